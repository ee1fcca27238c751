"""Reports on behaviour that the month versus prior year comparison cannot detect."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tidemark.operators.exposure import (
    attach_redemptions_since_exposure,
    trace_exposure,
)
from tidemark.operators.joins import lookup
from tidemark.operators.transfers import pair_transfers
from tidemark.operators.trends import compute_monthly_means, score_trends
from tidemark.plans.monitor import Monitor
from tidemark.settings import DEFAULTS, HIGHEST_RATING, REDEMPTION, Settings


def watch_list_exposure(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return holders reachable from the Watch List via time-ordered transfers, with their redemptions since exposure.

    Detection ignores transfers, so units can be passed to a holder who redeems them under a more lenient threshold.
    """
    monitor = Monitor.from_folder(spark, data_dir, settings)
    scope = (settings.segmentation_scenario, monitor.whole_period)
    ratings = monitor.holder_ratings()
    watch_list_holders = ratings.filter(col("risk_rating") == HIGHEST_RATING)
    exposed_holders = trace_exposure(
        pair_transfers(monitor.trades(*scope)), watch_list_holders
    )
    return attach_redemptions_since_exposure(
        exposed_holders,
        monitor.activity(*scope).filter(col("txn_type") == REDEMPTION),
        ratings,
    )


def creeping_increases(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    min_months: int = 6,
    limit: float = 1.96,
) -> DataFrame:
    """Score the monotonic trend in each monitored holding's monthly mean trade size, over the whole ledger."""
    monitor = Monitor.from_folder(spark, data_dir, settings)
    activity = monitor.monitored_activity(monitor.whole_period)
    trends = monitor.while_segmenting(
        lambda: score_trends(compute_monthly_means(activity), min_months, limit)
    )
    return lookup(trends, monitor.segments.select("holder_id"), ["holder_id"], "semi")
