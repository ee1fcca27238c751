"""Distributed prefix sums for groups of any size and number, without a window over an entire group."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
)

from tidemark.sources.scratch import materialize


def with_prefix_sum(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    weight: Column | int = 1,
    store: Callable[[DataFrame, str], DataFrame] = materialize,
) -> DataFrame:
    """Add ``offset``, the exclusive prefix sum of the integer ``weight`` per group (by default a zero-based index).

    Null keys form their own group. Rows that tie on ``order_by`` are ordered arbitrarily.

    Rows are evenly range-partitioned, so a large group spans many partitions, and summed within each partition. Only a
    partition's first group can start in an earlier one, so at most one carry-over row per partition is broadcast.
    """
    # Materialize before range sampling to avoid recomputation, and after it so both reads see the same partitions.
    weighted = df.withColumns(
        {"_weight": lit(weight).cast("bigint"), "_row": monotonically_increasing_id()}
    )
    sort_cols = [*keys, *order_by, "_row"]
    partitioned = (
        store(weighted, "unordered")
        .repartitionByRange(*sort_cols)
        .sortWithinPartitions(*sort_cols)
    )
    partitioned = partitioned.withColumns(
        {"_range": spark_partition_id(), "_row": monotonically_increasing_id()}
    )
    partitioned = store(partitioned, "ordered")

    subtotals = partitioned.groupBy(*keys, "_range").agg(
        F.sum("_weight").alias("_weight"), F.max("_row").alias("_row")
    )
    carry_overs = subtotals.select(
        col("_range").alias("_into"),
        col("_row").alias("_up_to"),
        _exclusive_prefix_sum(keys).alias("_carry"),
    ).filter(col("_carry") != 0)
    join_condition = (col("_range") == col("_into")) & (col("_row") <= col("_up_to"))
    local_sums = partitioned.withColumn(
        "offset", _exclusive_prefix_sum(["_range", *keys])
    )
    local_sums = local_sums.join(broadcast(carry_overs), join_condition, "left")
    total_offset = col("offset") + coalesce("_carry", lit(0))
    return local_sums.withColumn("offset", total_offset).drop(
        "_weight", "_row", "_range", *carry_overs.columns
    )


def _exclusive_prefix_sum(keys: Sequence[str]) -> Column:
    window = (
        Window.partitionBy(*keys or [lit(0)])
        .orderBy("_row")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return F.sum("_weight").over(window) - col("_weight")
