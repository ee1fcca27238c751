"""Calibrate alert thresholds from the distribution of observed increases in each segment."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, broadcast, col, count_if, try_divide, when

from tidemark.operators.comparison import compare_windows, find_distinct_increases
from tidemark.operators.joins import lookup
from tidemark.operators.quantiles import estimated_quantiles, lower_quantiles
from tidemark.settings import (
    HOLDING,
    METRICS,
    PERCENTILES,
    SEGMENT_KEYS,
    Period,
    Windows,
)
from tidemark.sources.scratch import materialize

# Thresholds are computed per metric and segment pair: 2 x 2 x 4 groups, regardless of data volume.
THRESHOLD_KEYS = ("metric", *SEGMENT_KEYS)
THRESHOLD_COLUMNS = (*THRESHOLD_KEYS, "percentile", "threshold")

_QUANTILE_RENAMES = {"value_count": "point_count", "quantile": "threshold"}


def observed_increases(
    activity: DataFrame,
    as_of_period: Period,
    windows: Windows,
    keys: Sequence[str] = HOLDING,
    since: date | None = None,
) -> DataFrame:
    """Return the distinct increases over ``as_of_period``. Activity without history does not count as an increase."""
    return find_distinct_increases(
        compare_windows(
            activity, keys, as_of_period, windows, no_history=0.0, since=since
        ),
        keys,
    )


def to_calibration_points(increases: DataFrame, segments: DataFrame) -> DataFrame:
    """Build calibration points by inner joining the observed increases to ``segments`` on ``holder_id``.

    Segments are holder attributes and do not affect means or peaks, so they are joined to the increases
    rather than to the much larger trades table.
    """
    return lookup(increases, segments, ["holder_id"], "inner")


def materialize_increases(
    points: DataFrame, keys: Sequence[str] = THRESHOLD_KEYS
) -> DataFrame:
    """Materialize only the columns needed to compute thresholds, since they are scanned several times."""
    return materialize(points.select(*keys, "increase"), "points")


def compute_thresholds(
    materialized_points: DataFrame,
    percentiles: Sequence[float] = PERCENTILES,
    keys: Sequence[str] = THRESHOLD_KEYS,
) -> DataFrame:
    """Return the observed increase at each percentile per group, along with the group's ``point_count``."""
    return lower_quantiles(
        materialized_points, keys, "increase", percentiles
    ).withColumnsRenamed(_QUANTILE_RENAMES)


def calibrate(
    points: DataFrame, percentiles: Sequence[float] = PERCENTILES
) -> DataFrame:
    """Eagerly compute and materialize the thresholds for the given calibration points."""
    return materialize(
        compute_thresholds(materialize_increases(points), percentiles), "thresholds"
    )


def estimate_thresholds(
    points: DataFrame, percentiles: Sequence[float], rank_error: float
) -> DataFrame:
    """Approximate ``compute_thresholds`` to within ``rank_error``, without materializing the points."""
    estimates = estimated_quantiles(
        points, THRESHOLD_KEYS, "increase", percentiles, rank_error
    )
    return estimates.withColumnsRenamed(_QUANTILE_RENAMES)


def average_duplicate_thresholds(thresholds: DataFrame) -> DataFrame:
    """Average thresholds per group and percentile. Duplicates in an edited file would otherwise each raise an alert."""
    return thresholds.groupBy(*THRESHOLD_KEYS, "percentile").agg(
        avg("threshold").alias("threshold")
    )


def pivot_columns(
    percentiles: Sequence[float] = PERCENTILES,
) -> dict[str, tuple[str, float]]:
    """Map pivot column names such as ``avg_p95`` to their metric and percentile."""
    return {
        f"{metric}_p{p * 100:g}".replace(".", "_"): (metric, p)
        for metric in METRICS
        for p in percentiles
    }


def pivot_thresholds(
    thresholds: DataFrame, percentiles: Sequence[float] = PERCENTILES
) -> DataFrame:
    """Pivot to one row per segment pair, with a column per metric and percentile. Duplicates are averaged."""
    agg_exprs = [
        avg(
            when((col("metric") == metric) & (col("percentile") == p), col("threshold"))
        ).alias(name)
        for name, (metric, p) in pivot_columns(percentiles).items()
    ]
    return thresholds.groupBy(*SEGMENT_KEYS).agg(*agg_exprs)


def backtest_thresholds(
    thresholds: DataFrame, materialized_points: DataFrame, percentiles: Sequence[float]
) -> DataFrame:
    """Compute the share of later points that exceed each threshold, and the threshold's drift if recalibrated."""
    join_keys = [*THRESHOLD_KEYS, "percentile"]
    thresholds = thresholds.select(*THRESHOLD_COLUMNS)
    recalibrated = compute_thresholds(
        materialized_points, percentiles
    ).withColumnRenamed("threshold", "new_threshold")
    above_counts = (
        materialized_points.join(broadcast(thresholds), list(THRESHOLD_KEYS))
        .groupBy(*join_keys)
        .agg(count_if(col("increase") > col("threshold")).alias("above_count"))
    )
    results = thresholds.join(
        recalibrated.join(above_counts, join_keys), join_keys, "left"
    ).fillna(0, ["point_count", "above_count"])
    return results.select(
        *THRESHOLD_COLUMNS,
        "point_count",
        "above_count",
        try_divide("above_count", "point_count").alias("above_share"),
        "new_threshold",
        try_divide("new_threshold", "threshold").alias("drift"),
    )
