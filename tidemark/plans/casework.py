"""Reports for investigators and auditors."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidemark.operators import casework
from tidemark.operators.alerts import (
    HOLDER_ATTRIBUTES,
    attach_holders,
    explode_spans_by_day,
    merge_breach_episodes,
)
from tidemark.operators.comparison import find_increase_spans
from tidemark.plans.monitor import Monitor
from tidemark.session import run_concurrently
from tidemark.settings import DEFAULTS, HOLDING, Settings
from tidemark.sources.scratch import materialize


def alert_evidence(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the trades that triggered each alert and the lookback trades they were compared with."""
    monitor = Monitor.from_folder(spark, data_dir, settings)
    alerts, trades = run_concurrently(
        spark,
        monitor.alerts,
        lambda: monitor.monitored_trades(settings.detection_period),
    )
    return casework.gather_evidence(alerts, trades, settings.windows)


def alert_episodes(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Merge each holding's consecutive breach days in the monitored year into episodes, one per behaviour change."""
    return _year_episodes(Monitor.from_folder(spark, data_dir, settings))


def review_hit_rates(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Measure the monitor's precision and recall against investigators' case reviews."""
    monitor = Monitor.from_folder(spark, data_dir, settings)
    reviews = monitor.register["case_reviews"]
    return casework.measure_hit_rates(
        reviews, _year_episodes(monitor), monitor.segments, settings.monitored_year
    )


def _year_episodes(monitor: Monitor) -> DataFrame:
    return merge_breach_episodes(
        monitor.breaches(
            monitor.compare_with_full_history(monitor.settings.monitored_year)
        )
    )


def investigation_queue(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS, length: int = 100
) -> DataFrame:
    """Return the top ``length`` alerted holders per risk rating, ranked by largest trigger amount."""
    return casework.rank_review_queue(
        Monitor.from_folder(spark, data_dir, settings).alerts(), length
    )


def alert_rates(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute the alert rate among compared holders and the count of no-history alerts, per segment and rating."""
    monitor = Monitor.from_folder(spark, data_dir, settings)
    spans = monitor.while_calibrating(monitor.compare)
    compared_holders = attach_holders(
        spans.select("holder_id").distinct(), monitor.rated_holders()
    )
    return casework.measure_alert_rates(compared_holders, monitor.alerts(spans))


def increase_scores(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Score each increase on the detection days from 0 to 1 by its percentile rank among the calibration points."""
    monitor = Monitor.from_folder(spark, data_dir, settings)
    points, increases = run_concurrently(
        spark,
        monitor.points,
        lambda: materialize(
            find_increase_spans(monitor.compare(), HOLDING), "increases"
        ),
    )
    output_columns = ["metric", *HOLDER_ATTRIBUTES, *HOLDING, "increase"]
    rated_increases = attach_holders(increases, monitor.rated_holders()).select(
        *output_columns, "first_as_of", "last_as_of"
    )
    scored_increases = casework.score_increases(rated_increases, points)
    return explode_spans_by_day(scored_increases).select(
        "as_of", *output_columns, "point_count", "points_below", "score"
    )


def near_miss_sample(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS, size: int = 25
) -> DataFrame:
    """Deterministically sample holdings with an increase but no alert, to test whether thresholds are too high."""
    monitor = Monitor.from_folder(spark, data_dir, settings)
    increases = monitor.while_calibrating(
        lambda: find_increase_spans(monitor.compare(), HOLDING)
    )
    candidates = casework.find_near_misses(
        increases, monitor.rated_holders(), monitor.thresholds, settings.risk_tiers
    )
    return casework.draw_sample(candidates, size).select(
        "metric",
        "risk_rating",
        "draw",
        *HOLDING,
        "largest_increase",
        "threshold",
        "candidate_count",
    )
