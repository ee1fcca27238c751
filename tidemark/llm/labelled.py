"""Bounded sampling of labelled documents for classifier training."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, broadcast, col, lit, struct, xxhash64

from tidemark.operators.joins import lookup


def sample_labelled_documents(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int,
    seed: int,
    id_col: str,
    label_col: str,
) -> DataFrame:
    """Sample at most ``max_examples`` documents, returning ``draw``, ``label`` and the full ``row`` from ``docs``.

    The ids with the smallest seeded hashes are selected, so the sample is independent of partitioning; sort by
    ``draw`` for a deterministic order. Null ids, labels other than 0 and 1, and ids with conflicting labels are
    excluded. Rows are deduplicated by id, keeping the minimum row.
    """
    id_labels = labels.select(
        col(id_col).alias("id"), col(label_col).cast("int").alias("label")
    )
    id_labels = (
        id_labels.filter(col("label").isin(0, 1))
        .groupBy("id")
        .agg(avg("label").alias("label"))
    )
    rows = docs.select(col(id_col).alias("id"), struct("*").alias("row"))
    valid_labels = lookup(
        id_labels.filter(col("label").isin(0, 1)),
        rows.select("id").distinct(),
        ["id"],
        "left_semi",
    )

    sampled_labels = (
        valid_labels.withColumn("draw", xxhash64(lit(seed), "id"))
        .orderBy("draw")
        .limit(max_examples)
    )
    return (
        rows.join(broadcast(sampled_labels), "id")
        .groupBy("draw", "label")
        .agg(F.min("row").alias("row"))
    )
