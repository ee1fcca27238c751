"""Approximate distinct holder counts and bootstrap confidence intervals for thresholds."""

from __future__ import annotations

import math
from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count_distinct,
    explode,
    floor,
    greatest,
    least,
    lit,
    log,
    month,
    percentile,
    sequence,
    shiftrightunsigned,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union_agg,
    trunc,
    try_divide,
    when,
    xxhash64,
    year,
)

from tidemark.functions.dates import month_key
from tidemark.operators.frames import cross_join_values
from tidemark.operators.quantiles import lower_position
from tidemark.operators.thresholds import THRESHOLD_KEYS, compute_thresholds
from tidemark.settings import HOLDING
from tidemark.sources.scratch import materialize

# A sketch keeps the 2^12 smallest hashes: it is exact up to 4,096 holders, with about 1.6% error above that.
_SKETCH_BITS = 12

# Bins per unit of log(increase) in the initial histogram, and sub-bins per refinement of the bin that contains
# a threshold. Neither affects the result.
_STEPS_PER_LOG_UNIT = 50
_CUTS = 256

# The Poisson(1) CDF at 0, 1, 2, ..., truncated where it is indistinguishable from 1 in double precision.
_POISSON_CDF = tuple(
    accumulate(math.exp(-1) / math.factorial(count) for count in range(18))
)


def estimate_active_holders(trades: DataFrame, trailing_months: int = 12) -> DataFrame:
    """Return the trade count and estimated monthly and trailing distinct holders for each fund and month.

    Only bounded-size sketches are shuffled. A theta sketch depends only on the set of holders,
    so duplicate trades and row order do not affect the estimates.
    """
    monthly_sketches = (
        trades.dropna(subset=list(HOLDING))
        .groupBy("fund_id", trunc("trade_date", "month").alias("month"))
        .agg(
            F.count("*").alias("trade_count"),
            # Hash the id first because the sketch ignores empty strings.
            theta_sketch_agg(xxhash64("holder_id"), _SKETCH_BITS).alias("holders"),
        )
    )
    month_index = year("month") * 12 + month("month")
    trailing_window = (
        Window.partitionBy("fund_id")
        .orderBy(month_index)
        .rangeBetween(1 - trailing_months, 0)
    )
    return monthly_sketches.select(
        "fund_id",
        month_key("month").alias("trade_month"),
        "trade_count",
        theta_sketch_estimate("holders").alias("month_holders"),
        theta_sketch_estimate(
            theta_union_agg("holders", _SKETCH_BITS).over(trailing_window)
        ).alias("year_holders"),
    )


def bootstrap_thresholds(
    points: DataFrame,
    percentiles: Sequence[float],
    replicates: int = 200,
    confidence: float = 0.95,
    min_holders: int = 30,
    max_relative_width: float = 0.5,
) -> DataFrame:
    """Return each threshold with a bootstrap confidence interval and a ``trusted`` flag.

    A holder's points are correlated, so this is a cluster bootstrap: each replicate assigns every holder a
    Poisson weight and computes the exact threshold of the weighted points. Weights are derived from hashes, so
    reruns and task retries produce the same interval.

    A threshold is trusted if it is based on at least ``min_holders`` holders and its interval width is at most
    ``max_relative_width`` times the threshold.
    """
    group_keys = [*THRESHOLD_KEYS, "percentile"]
    materialized_points = materialize(
        points.select(*THRESHOLD_KEYS, "holder_id", "increase"), "points"
    )
    holder_counts = materialized_points.groupBy(*THRESHOLD_KEYS).agg(
        count_distinct("holder_id").alias("holder_count")
    )

    tail_probability = (1 - confidence) / 2
    intervals = (
        replicate_thresholds(materialized_points, percentiles, replicates)
        .groupBy(*group_keys)
        .agg(
            percentile("threshold", tail_probability).alias("low"),
            percentile("threshold", 1 - tail_probability).alias("high"),
        )
    )
    with_intervals = (
        compute_thresholds(materialized_points, percentiles)
        .join(holder_counts, list(THRESHOLD_KEYS))
        .join(intervals, group_keys, "left")
    )
    lower = least("low", "threshold")
    upper = greatest("high", "threshold")
    relative_width = (upper - lower) / col("threshold")
    return with_intervals.select(
        *group_keys,
        "point_count",
        "holder_count",
        "threshold",
        lower.alias("lower_bound"),
        upper.alias("upper_bound"),
        relative_width.alias("relative_width"),
        (
            (col("holder_count") >= min_holders)
            & (relative_width <= max_relative_width)
        ).alias("trusted"),
    )


def replicate_thresholds(
    points: DataFrame, percentiles: Sequence[float], replicates: int
) -> DataFrame:
    """Compute the ``threshold`` per group, percentile and ``replicate``, weighting points by ``bootstrap_weight``.

    A weighted histogram of increases locates the bin containing each threshold. Those bins are refined until
    a single value remains, so no group needs a full sort. One range per group, percentile and replicate is broadcast.
    """
    increase = col("increase")
    binned = points.withColumn("step", floor(log(increase) * _STEPS_PER_LOG_UNIT))
    group_keys = [*THRESHOLD_KEYS, "replicate"]

    def build_histogram(
        replicated_points: DataFrame, *extra_keys: Column | str
    ) -> DataFrame:
        resampled = replicated_points.withColumn(
            "weight", bootstrap_weight("holder_id", "replicate")
        ).filter(col("weight") > 0)
        aggregates = [
            F.sum("weight").alias("size"),
            F.min(increase).alias("low"),
            F.max(increase).alias("high"),
        ]
        return resampled.groupBy(*group_keys, "step", *extra_keys).agg(*aggregates)

    def find_threshold_bins(bins: DataFrame) -> DataFrame:
        preceding_weight = F.sum("size").over(
            Window.partitionBy(*group_keys, "percentile").orderBy("low")
        ) - col("size")
        rebased = bins.withColumn("position", col("position") - preceding_weight)
        return materialize(
            rebased.filter(col("position").between(0, col("size") - 1)), "ranges"
        )

    # Co-locate each bin's points so that the exploded replicates are aggregated map-side.
    partitioned = binned.repartitionByRange(*THRESHOLD_KEYS, "step", "holder_id")
    initial_histogram = build_histogram(
        partitioned.withColumn("replicate", explode(sequence(lit(1), lit(replicates))))
    )
    with_totals = cross_join_values(
        initial_histogram.withColumn(
            "total", F.sum("size").over(Window.partitionBy(*group_keys))
        ),
        percentile=percentiles,
    )
    ranges = find_threshold_bins(
        with_totals.withColumn(
            "position", lower_position(col("percentile"), col("total"))
        )
    )
    while not ranges.filter("low < high").isEmpty():
        points_in_range = binned.join(
            broadcast(ranges), [*THRESHOLD_KEYS, "step"]
        ).filter("increase BETWEEN low AND high")
        sub_bin = floor(
            try_divide(increase - col("low"), col("high") - col("low")) * _CUTS
        )
        ranges = find_threshold_bins(
            build_histogram(
                points_in_range, "percentile", "position", sub_bin.alias("cut")
            ).drop("cut")
        )
    return ranges.select(*group_keys, "percentile", col("low").alias("threshold"))


def bootstrap_weight(holder: Column | str, replicate: Column | str) -> Column:
    """Return a deterministic Poisson(1) weight: the number of times a replicate samples a holder."""
    uniform = shiftrightunsigned(xxhash64(replicate, holder), 11) / float(2**53)
    cases = [
        when(uniform < probability, count)
        for count, probability in enumerate(_POISSON_CDF)
    ]
    return coalesce(*cases, lit(len(cases)))
