"""Distributed ranking of values against very large populations."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    lit,
    spark_partition_id,
    xxhash64,
)

from tidemark.operators.frames import union_all
from tidemark.sources.scratch import materialize


def rank_among(
    probes: DataFrame, population: DataFrame, keys: Sequence[str], value_col: str
) -> DataFrame:
    """Add to each probe row its group's ``population_count`` and ``below``, the count of strictly smaller values.

    Both inputs are unioned and evenly range-partitioned, with a salt to avoid skew from repeated values.
    Running counts are computed within each partition and offset by the total of the preceding partitions.

    ``keys`` must have low cardinality (e.g. segments), as one offset per group and partition is broadcast.
    """
    value_counts = population.groupBy(*keys, value_col).agg(
        count("*").alias("_members")
    )
    salted_probes = probes.withColumns(
        {"_members": lit(0).cast("bigint"), "_spread": xxhash64(*probes.columns)}
    )

    # Probe rows have _members = 0, so they sort before population rows with the same value. Materialize
    # before range sampling to avoid recomputation, and after it so both reads see the same partitions.
    sort_cols = [value_col, "_members"]
    combined = materialize(union_all([salted_probes, value_counts]), "unranked")
    partitioned = combined.repartitionByRange(*keys, *sort_cols, "_spread").withColumn(
        "_range", spark_partition_id()
    )
    partitioned = materialize(partitioned, "ranked")

    group_window = Window.partitionBy(*keys)
    partition_sizes = partitioned.groupBy(*keys, "_range").agg(
        F.sum("_members").alias("_size")
    )
    offsets = partition_sizes.select(
        *keys,
        "_range",
        (F.sum("_size").over(group_window.orderBy("_range")) - col("_size")).alias(
            "_offset"
        ),
        F.sum("_size").over(group_window).alias("population_count"),
    )
    running_count = F.sum("_members").over(
        Window.partitionBy(*keys, "_range").orderBy(*sort_cols)
    )
    probe_counts = partitioned.withColumn("_in_range", running_count).filter(
        col("_members") == 0
    )
    return probe_counts.join(broadcast(offsets), [*keys, "_range"]).select(
        *probes.columns,
        "population_count",
        (col("_offset") + col("_in_range")).alias("below"),
    )
