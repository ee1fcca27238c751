"""Alert evidence, review queues and reports for investigators and auditors."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    count,
    count_distinct,
    count_if,
    date_add,
    desc,
    row_number,
    sha2,
    try_divide,
    when,
)

from tidemark.functions.dates import lookback_end, lookback_start, in_period
from tidemark.functions.labels import NO_SEGMENT
from tidemark.functions.money import lacks_history
from tidemark.operators.alerts import (
    HOLDER_ATTRIBUTES,
    MONITORING_KEY,
    attach_holders,
    attach_threshold,
)
from tidemark.operators.joins import lookup, point_in_time_lookup
from tidemark.operators.ranking import rank_among
from tidemark.operators.thresholds import THRESHOLD_KEYS
from tidemark.settings import AVG, HOLDING, METRICS, Period, Windows
from tidemark.sources.scratch import materialize


def count_without_history() -> Column:
    """Return an aggregate expression counting alerts raised solely because the lookback is missing or zero."""
    return count_if(lacks_history(col("lookback_value")))


def gather_evidence(
    alerts: DataFrame, trades: DataFrame, windows: Windows
) -> DataFrame:
    """Join each alert to the trades in its trigger or lookback window, as of the day it was first raised.

    A holding has at most one alert per metric, rating and as-of day, which bounds the join fan-out per trade.
    """
    alert_date = col("first_as_of")
    trade_date = col("trade_date")
    bounds = alerts.select(
        *MONITORING_KEY,
        alert_date,
        lookback_start(alert_date, windows).alias("since"),
        lookback_end(alert_date, windows).alias("until"),
    )
    in_lookback = trade_date.between(col("since"), col("until"))
    in_trigger = trade_date.between(
        when(col("metric") == AVG, date_add("until", 1)).otherwise(alert_date),
        alert_date,
    )
    matched = lookup(
        trades, bounds, ["risk_rating", *HOLDING], "inner", in_lookback | in_trigger
    )
    window_name = (
        when(in_lookback, "lookback").otherwise("trigger").alias("window_name")
    )
    return matched.select(
        *MONITORING_KEY,
        alert_date,
        window_name,
        "txn_id",
        "trade_date",
        "txn_type",
        "amount_usd",
    )


def rank_review_queue(alerts: DataFrame, top_n: int) -> DataFrame:
    """Return the ``top_n`` alerted holders per risk rating, ranked by largest trigger amount.

    Spark applies the rank limit in each task before the shuffle, so no task has to process an entire rating.
    """
    holders = alerts.groupBy("risk_rating", "holder_id").agg(
        count("*").alias("alert_count"),
        count_distinct("fund_id").alias("fund_count"),
        count_without_history().alias("no_history_count"),
        F.max("trigger_value").alias("largest_trigger"),
        F.min("first_as_of").alias("first_as_of"),
    )
    priority_window = Window.partitionBy("risk_rating").orderBy(
        desc("largest_trigger"), desc("alert_count"), "holder_id"
    )
    ranked = holders.withColumn(
        "queue_rank", row_number().over(priority_window)
    ).filter(col("queue_rank") <= top_n)
    return ranked.select("risk_rating", "holder_id", "queue_rank", *holders.columns[2:])


def measure_alert_rates(compared_holders: DataFrame, alerts: DataFrame) -> DataFrame:
    """Compute alert counts and the fraction of compared holders alerted, per segment pair and risk rating."""
    count_exprs = {
        "alerted_holders": count_distinct("holder_id"),
        **{f"{metric}_alerts": count_if(col("metric") == metric) for metric in METRICS},
        "no_history_alerts": count_without_history(),
    }
    holder_counts = compared_holders.groupBy(*HOLDER_ATTRIBUTES).agg(
        count("*").alias("compared_holders")
    )
    alert_counts = alerts.groupBy(*HOLDER_ATTRIBUTES).agg(
        *[expr.alias(name) for name, expr in count_exprs.items()]
    )
    counts = holder_counts.join(alert_counts, list(HOLDER_ATTRIBUTES), "left").fillna(
        0, list(count_exprs)
    )
    return counts.withColumn(
        "alert_rate", col("alerted_holders") / col("compared_holders")
    )


def score_increases(increases: DataFrame, calibration_points: DataFrame) -> DataFrame:
    """Add a ``score`` to each increase: the fraction of its segments' calibration points strictly below it."""
    ranked = rank_among(increases, calibration_points, THRESHOLD_KEYS, "increase")
    renamed = ranked.withColumnsRenamed(
        {"population_count": "point_count", "below": "points_below"}
    )
    return renamed.withColumn("score", try_divide("points_below", "point_count"))


def find_near_misses(
    increases: DataFrame,
    rated_holders: DataFrame,
    thresholds: DataFrame,
    risk_tiers: Mapping[str, float],
) -> DataFrame:
    """Return the holdings whose ``largest_increase`` for a metric is at or below their rating's threshold."""
    max_increases = increases.groupBy("metric", *HOLDING).agg(
        F.max("increase").alias("largest_increase")
    )
    with_threshold = attach_threshold(
        attach_holders(max_increases, rated_holders), thresholds, risk_tiers
    )
    near_misses = with_threshold.filter(col("largest_increase") <= col("threshold"))
    return near_misses.select(*MONITORING_KEY, "largest_increase", "threshold")


def draw_sample(candidates: DataFrame, sample_size: int) -> DataFrame:
    """Sample ``sample_size`` holdings per metric and rating, in hash order so that auditors can reproduce it."""
    strata_cols = ["metric", "risk_rating"]
    candidates = materialize(candidates, "candidates")
    sample_window = Window.partitionBy(*strata_cols).orderBy(
        sha2(concat_ws("|", *HOLDING), 256), "holder_id"
    )
    sampled = candidates.withColumn("draw", row_number().over(sample_window)).filter(
        col("draw") <= sample_size
    )
    return sampled.join(
        candidates.groupBy(*strata_cols).agg(count("*").alias("candidate_count")),
        strata_cols,
    )


def measure_hit_rates(
    case_reviews: DataFrame, episodes: DataFrame, segments: DataFrame, period: Period
) -> DataFrame:
    """Compute the confusion matrix, precision and recall per quantitative segment for decided reviews in ``period``."""
    decided_reviews = case_reviews.filter(
        in_period("activity_date", period) & col("suspicious").isin(0, 1)
    )
    review_counts = decided_reviews.groupBy(
        *HOLDING, "activity_date", "suspicious"
    ).count()
    breach_intervals = episodes.select(
        *HOLDING,
        col("start_date").alias("first_day"),
        col("end_date").alias("last_day"),
        "start_date",
    )
    matched = point_in_time_lookup(
        review_counts, breach_intervals, HOLDING, "activity_date", bucket_days=32
    )
    with_segment = lookup(
        matched, segments.select("holder_id", "quant_segment"), ["holder_id"]
    )
    is_flagged = col("start_date").isNotNull()
    is_suspicious = col("suspicious") == 1

    def count_reviews(condition: Column) -> Column:
        return F.sum(when(condition, col("count")).otherwise(0))

    return (
        with_segment.fillna({"quant_segment": NO_SEGMENT})
        .groupBy("quant_segment")
        .agg(
            count_reviews(is_flagged & is_suspicious).alias("true_positives"),
            count_reviews(is_flagged & ~is_suspicious).alias("false_positives"),
            count_reviews(~is_flagged & is_suspicious).alias("false_negatives"),
            count_reviews(~is_flagged & ~is_suspicious).alias("true_negatives"),
            try_divide(
                count_reviews(is_flagged & is_suspicious), count_reviews(is_flagged)
            ).alias("hit_rate"),
            try_divide(
                count_reviews(is_flagged & is_suspicious), count_reviews(is_suspicious)
            ).alias("catch_rate"),
        )
    )
