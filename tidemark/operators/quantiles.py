"""Quantiles for a few very large groups, without sorting an entire group in a single task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    broadcast,
    col,
    floor,
    inline,
    lit,
    log1p,
    percentile_approx,
    signum,
)

from tidemark.operators.frames import cross_join_values

# Maximum number of values a single task sorts per quantile.
SORT_LIMIT = 2_000_000

# Buckets per unit of log(1 + value) for each pass. In the final pass, a bucket spans only a few distinct doubles.
_RESOLUTIONS = (2**10, 2**20, 2**30, 2**40, 2**50)


def lower_position(percentile: Column, count: Column) -> Column:
    """Return the zero-based position floor(percentile * (count - 1)), avoiding floating-point rounding errors."""
    return floor(percentile.cast("decimal(13,12)") * (count - 1)).cast("bigint")


def lower_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    percentiles: Sequence[float],
    sort_limit: int = SORT_LIMIT,
) -> DataFrame:
    """Return the exact ``quantile`` at ``lower_position`` and the ``value_count`` per group and ``percentile``.

    A histogram built in parallel locates the bucket containing each target position. Buckets with more
    than ``sort_limit`` values are refined with a finer histogram, and only the remaining candidates are
    sorted. Two scans suffice for up to billions of values and the input rows are never shuffled. Because
    it is scanned repeatedly, ``df`` should be materialized. Null values and keys are ignored.

    ``keys`` must have low cardinality (e.g. segments), as one bucket per group and percentile is broadcast.
    """
    _validate_percentiles(percentiles)
    values = df.select(*keys, col(value_col).alias("_value")).dropna()
    log_value = signum("_value") * log1p(F.abs("_value"))
    target_cols = [*keys, "percentile", "value_count", "_position"]

    histogram = _histogram(values, keys, floor(log_value * _RESOLUTIONS[0]))
    with_counts = histogram.withColumn(
        "value_count", F.sum("_size").over(Window.partitionBy(*keys))
    )
    targets = cross_join_values(
        with_counts, percentile=sorted({float(p) for p in percentiles})
    )
    ranges = _locate(
        targets.withColumn(
            "_position", lower_position(col("percentile"), col("value_count"))
        ),
        keys,
    )

    def refine_ranges(current_ranges: DataFrame, bucket: Column) -> DataFrame:
        candidates = values.join(broadcast(current_ranges), list(keys)).filter(
            "_value BETWEEN _low AND _high"
        )
        return _locate(_histogram(candidates, target_cols, bucket), keys)

    for resolution in _RESOLUTIONS[1:]:
        arrow_ranges = ranges.toArrow()
        ranges = df.sparkSession.createDataFrame(arrow_ranges, ranges.schema)
        if all(
            row["_size"] <= sort_limit or row["_low"] == row["_high"]
            for row in arrow_ranges.to_pylist()
        ):
            break
        ranges = refine_ranges(ranges, floor(log_value * resolution))
    return refine_ranges(ranges, col("_value")).select(
        *keys, "percentile", "value_count", col("_low").alias("quantile")
    )


def _histogram(values: DataFrame, keys: Sequence[str], bucket: Column) -> DataFrame:
    return values.groupBy(*keys, bucket.alias("_bucket")).agg(
        F.count("*").alias("_size"),
        F.min("_value").alias("_low"),
        F.max("_value").alias("_high"),
    )


def _locate(histogram: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Select the bucket containing each target position and make the position relative to the bucket's start."""
    bucket_offset = F.sum("_size").over(
        Window.partitionBy(*keys, "percentile").orderBy("_bucket")
    ) - col("_size")
    shifted = histogram.withColumn("_position", col("_position") - bucket_offset).drop(
        "_bucket"
    )
    return shifted.filter((col("_position") >= 0) & (col("_position") < col("_size")))


def estimated_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    percentiles: Sequence[float],
    rank_error: float,
) -> DataFrame:
    """Approximate ``lower_quantiles`` in a single scan, for any number of groups.

    Each quantile is a value from its group, at most ``rank_error * value_count + 1`` ranks from the exact position.
    """
    _validate_percentiles(percentiles)
    sorted_percentiles = sorted({float(p) for p in percentiles})

    # Merging summaries from many tasks can exceed the nominal error, so request a quarter of the allowed error.
    summaries = (
        df.dropna(subset=value_col)
        .groupBy(*keys)
        .agg(
            F.count("*").alias("value_count"),
            percentile_approx(value_col, sorted_percentiles, int(4 / rank_error)).alias(
                "quantile"
            ),
        )
    )
    pairs = arrays_zip(
        array(*map(lit, sorted_percentiles)).alias("percentile"), "quantile"
    )
    return summaries.select(*keys, "value_count", inline(pairs))


def _validate_percentiles(percentiles: Sequence[float]) -> None:
    if not percentiles or not all(0 <= p <= 1 for p in percentiles):
        raise ValueError(
            f"percentiles must be shares from 0 to 1, not {list(percentiles)}"
        )
