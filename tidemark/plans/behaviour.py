"""Reports on the intermediate stages between valued trades and alerts, and detection with other grouping keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from tidemark.operators.activity import aggregate_date_range, mean_amount, peak_amount
from tidemark.operators.alerts import (
    HOLDER_ATTRIBUTES,
    attach_holders,
    explode_spans_by_day,
)
from tidemark.operators.comparison import (
    MEASURE_COLUMNS,
    STATE_COLUMNS,
    explode_comparison_by_day,
)
from tidemark.operators.eligibility import TRADE_IDENTITY
from tidemark.operators.frames import cross_join_values
from tidemark.operators.thresholds import calibrate
from tidemark.plans.monitor import Monitor
from tidemark.session import run_concurrently
from tidemark.settings import DEFAULTS, HOLDING, SEGMENT_KEYS, Period, Settings
from tidemark.sources.scratch import materialize


def monitored_trades(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the monitored purchases and redemptions in the detection period, with holder segments."""
    trades = Monitor.from_folder(spark, data_dir, settings).monitored_trades(
        settings.detection_period
    )
    return trades.select(*TRADE_IDENTITY, *HOLDER_ATTRIBUTES, "amount_usd")


def range_aggregate(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    dates: Period | None = None,
) -> DataFrame:
    """Compute the trade count, mean amount and peak amount per holding over a date range.

    ``dates`` defaults to the last detection day's lookback window. The "detection" phase groups by risk rating,
    while the "thresholds" phase aggregates across a holder's ratings.
    """
    monitor = Monitor.from_folder(spark, data_dir, settings)
    activity = monitor.monitored_activity()
    holding_stats = aggregate_date_range(
        activity,
        dates or settings.windows.lookback(settings.detection_end),
        HOLDING,
        F.sum("trade_count").alias("trades"),
        mean_amount(activity).alias("avg_amount"),
        peak_amount().alias("peak_amount"),
    )
    with_phase = cross_join_values(
        attach_holders(holding_stats, monitor.rated_holders()),
        phase=("detection", "thresholds"),
    )
    rating = (
        when(col("phase") == "detection", col("risk_rating"))
        .otherwise("any")
        .alias("risk_rating")
    )
    return with_phase.groupBy("phase", *SEGMENT_KEYS, rating, *HOLDING).agg(
        F.sum(col("trades") * col("copies")).alias("trade_count"),
        F.max("avg_amount").alias("avg_amount"),
        F.max("peak_amount").alias("peak_amount"),
    )


def behaviour_comparison(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compare the trailing month's average and the daily peak with the prior year, per detection day and holding."""
    monitor = Monitor.from_folder(spark, data_dir, settings)
    spans = attach_holders(
        monitor.while_segmenting(monitor.compare), monitor.rated_holders()
    )
    return explode_comparison_by_day(spans).select(
        "as_of", *HOLDER_ATTRIBUTES, *HOLDING, *MEASURE_COLUMNS
    )


def calibration_points(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the calibration year's distinct increases, from which thresholds are computed."""
    points = Monitor.from_folder(spark, data_dir, settings).points()
    return points.select(
        "metric", *SEGMENT_KEYS, *HOLDING, "first_as_of", *STATE_COLUMNS, "increase"
    )


def daily_breaches(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each holding's threshold breaches per detection day, before they are deduplicated into alerts."""
    monitor = Monitor.from_folder(spark, data_dir, settings)
    breaches = explode_spans_by_day(monitor.breaches())
    return breaches.select(
        "as_of",
        "metric",
        *HOLDER_ATTRIBUTES,
        *HOLDING,
        *STATE_COLUMNS,
        "increase",
        "percentile",
        "threshold",
    )


def alerts_by_trade_type(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute alerts separately for purchases and redemptions, so one cannot mask a spike in the other."""
    return compute_alerts_by_keys(
        Monitor.from_folder(spark, data_dir, settings), [*HOLDING, "txn_type"]
    )


def cross_fund_alerts(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute alerts per holder across all funds, so a switch of funds is compared with the holder's full history."""
    return compute_alerts_by_keys(
        Monitor.from_folder(spark, data_dir, settings), ["holder_id"]
    )


def compute_alerts_by_keys(monitor: Monitor, keys: Sequence[str]) -> DataFrame:
    """Run calibration and detection with trades grouped by ``keys``, which must include ``holder_id``."""
    thresholds, spans = run_concurrently(
        monitor.spark,
        lambda: calibrate(monitor.points(keys=keys), monitor.settings.percentiles),
        lambda: materialize(monitor.compare(keys=keys), "comparisons"),
    )
    return monitor.using(monitor.segments, thresholds).alerts(spans, keys)
