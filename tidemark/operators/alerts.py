"""Alert detection: compare holding increases with the threshold for the holder's segment and risk rating."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, datediff, struct, when

from tidemark.functions.dates import explode_date_range
from tidemark.functions.labels import tier_percentile
from tidemark.operators.comparison import STATE_COLUMNS
from tidemark.operators.joins import lookup
from tidemark.operators.thresholds import THRESHOLD_KEYS, pivot_thresholds
from tidemark.settings import HOLDING, METRICS, SEGMENT_KEYS

# Holder attributes used in detection.
HOLDER_ATTRIBUTES = (*SEGMENT_KEYS, "risk_rating")

# MONITORING_KEY identifies a metric, risk rating and holding; ALERT_KEY is the deduplication key for its alerts.
MONITORING_KEY = ("metric", "risk_rating", *HOLDING)
ALERT_KEY = (*MONITORING_KEY, *STATE_COLUMNS)


def alert_columns(keys: Sequence[str] = HOLDING) -> list[str]:
    return [
        "metric",
        *HOLDER_ATTRIBUTES,
        *keys,
        "first_as_of",
        "last_as_of",
        *STATE_COLUMNS,
        "increase",
    ]


def attach_holders(df: DataFrame, rated_holders: DataFrame) -> DataFrame:
    """Inner join to the monitored holders, returning each matching row once per risk rating.

    Multiple holder info rows duplicate all of a holder's trades equally, leaving means and peaks unchanged.
    Comparisons are therefore computed without the holder tables, and the join is deferred to this step.
    """
    return lookup(df, rated_holders, ["holder_id"], "inner")


def attach_threshold(
    rated_df: DataFrame,
    thresholds: DataFrame,
    risk_tiers: Mapping[str, float],
    join_keys: Sequence[str] = THRESHOLD_KEYS,
) -> DataFrame:
    """Add the applicable ``percentile`` and ``threshold``. Rows with an unmatched rating or segment are dropped."""
    with_percentile = rated_df.withColumn(
        "percentile", tier_percentile(col("risk_rating"), risk_tiers)
    )
    return with_percentile.join(
        broadcast(thresholds.select(*join_keys, "percentile", "threshold")),
        [*join_keys, "percentile"],
    )


def find_breaches(
    increases: DataFrame,
    rated_holders: DataFrame,
    thresholds: DataFrame,
    risk_tiers: Mapping[str, float],
    join_keys: Sequence[str] = THRESHOLD_KEYS,
) -> DataFrame:
    """Return the increases that strictly exceed their threshold."""
    with_threshold = attach_threshold(
        attach_holders(increases, rated_holders), thresholds, risk_tiers, join_keys
    )
    return with_threshold.filter(col("increase") > col("threshold"))


def explode_spans_by_day(spans: DataFrame) -> DataFrame:
    """Explode each increase or breach span into one row per ``as_of`` day."""
    return spans.withColumn(
        "as_of", explode_date_range("first_as_of", "last_as_of")
    ).drop("first_as_of", "last_as_of")


def attach_segment_thresholds(
    alerts: DataFrame, thresholds: DataFrame, percentiles: Sequence[float]
) -> DataFrame:
    """Add all thresholds for each alert's segments so that investigators can assess its magnitude."""
    pivoted = pivot_thresholds(thresholds, percentiles)
    threshold_cols = [name for name in pivoted.columns if name not in SEGMENT_KEYS]
    return alerts.join(broadcast(pivoted), list(SEGMENT_KEYS), "left").select(
        *alerts.columns, *threshold_cols
    )


def merge_alerts(alerts: DataFrame) -> DataFrame:
    """Deduplicate alerts across runs, keeping the earliest record's values and the latest ``last_as_of``."""
    first_seen = F.min(struct("first_as_of", *SEGMENT_KEYS, "increase")).alias(
        "first_seen"
    )
    deduplicated = alerts.groupBy(*ALERT_KEY).agg(
        first_seen, F.max("last_as_of").alias("last_as_of")
    )
    return deduplicated.select("*", "first_seen.*").select(alert_columns())


def merge_breach_episodes(breach_spans: DataFrame) -> DataFrame:
    """Merge each holding's overlapping or adjacent breach spans into episodes, across all metrics and ratings.

    Spans are merged as intervals, without exploding them by day. A holding has at most two per as-of day.
    """
    spans = breach_spans.select(
        *HOLDING, "metric", "first_as_of", "last_as_of", "trigger_value"
    ).distinct()
    holding_window = Window.partitionBy(*HOLDING).orderBy("first_as_of", "metric")
    prev_max_end = F.max("last_as_of").over(
        holding_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    continues_episode = datediff("first_as_of", prev_max_end) <= 1
    with_episode_starts = spans.withColumn(
        "opens_on", when(~continues_episode.eqNullSafe(True), col("first_as_of"))
    )
    span_days = datediff("last_as_of", "first_as_of") + 1
    return (
        with_episode_starts.withColumn(
            "start_date", F.max("opens_on").over(holding_window)
        )
        .groupBy(*HOLDING, "start_date")
        .agg(
            F.max("last_as_of").alias("end_date"),
            (datediff(F.max("last_as_of"), "start_date") + 1)
            .cast("bigint")
            .alias("day_count"),
            *[
                F.sum(when(col("metric") == metric, span_days).otherwise(0)).alias(
                    f"{metric}_days"
                )
                for metric in METRICS
            ],
            F.max("trigger_value").alias("largest_trigger"),
        )
    )
