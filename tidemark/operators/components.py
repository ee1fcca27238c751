"""Connected components by iterative graph contraction."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    greatest,
    inline,
    least,
    lit,
    struct,
    xxhash64,
)

from tidemark.operators.joins import lookup
from tidemark.sources.scratch import materialize, scratch_folder


def symmetrise_edges(edges: DataFrame, src_col: str, dst_col: str) -> DataFrame:
    """Return each edge in both directions as ``node`` and ``neighbour``, keeping its other columns."""
    directed_edges = [
        struct(col(a).alias("node"), col(b).alias("neighbour"))
        for a, b in ((src_col, dst_col), (dst_col, src_col))
    ]
    return edges.select("*", inline(array(*directed_edges))).drop(src_col, dst_col)


def connected_components(edges: DataFrame, src_col: str, dst_col: str) -> DataFrame:
    """Return one row per ``node``, with a representative node of its component as the ``component`` label.

    Each iteration merges nodes into nearby nodes and relabels the remaining edges. The graph shrinks by a
    constant factor each time, so a chain of n nodes takes about log n iterations, a star of any size takes
    one, and the total cost is little more than that of the first iteration. Each iteration is checkpointed
    to the shared scratch folder, so losing an executor recomputes at most that iteration.
    """
    remaining_edges = edges.select(col(src_col).alias("a"), col(dst_col).alias("b"))
    merges: list[DataFrame] = []
    checkpoint = scratch_folder(edges.sparkSession, "edges")
    while not merges or not remaining_edges.isEmpty():
        merges.append(
            materialize(_choose_merges(remaining_edges, seed=len(merges)), "merges")
        )
        prev_checkpoint = checkpoint
        checkpoint = scratch_folder(edges.sparkSession, "edges")
        remaining_edges = checkpoint.overwrite_parquet(
            _contract_edges(remaining_edges, merges[-1])
        )
        prev_checkpoint.discard()
    checkpoint.discard()

    labels = merges.pop()
    for prev_merges in reversed(merges):
        final_labels = labels.select(
            col("node").alias("component"), col("component").alias("final")
        )
        joined = lookup(prev_merges, final_labels, ["component"])
        labels = joined.select(
            "node", coalesce("final", "component").alias("component")
        )
    return labels


def _choose_merges(edges: DataFrame, seed: int) -> DataFrame:
    """Map each node to the lower-ranked of its minimum neighbour and that neighbour's minimum neighbour.

    Nodes are ranked by a hash reseeded on each iteration, because ordering by id could hit the worst case.
    """

    def rank_by_hash(col_name: str) -> Column:
        return struct(
            xxhash64(lit(seed), col_name).alias("rank"), col(col_name).alias("id")
        )

    min_neighbours = (
        symmetrise_edges(edges, "a", "b")
        .groupBy("node")
        .agg(F.min(rank_by_hash("neighbour"))["id"].alias("near"))
    )
    two_hop_neighbours = lookup(
        min_neighbours, min_neighbours.toDF("near", "far"), ["near"]
    )
    return two_hop_neighbours.select(
        "node",
        least(rank_by_hash("near"), rank_by_hash("far"))["id"].alias("component"),
    )


def _contract_edges(edges: DataFrame, merges: DataFrame) -> DataFrame:
    relabelled = lookup(
        lookup(edges, merges.toDF("a", "new_a"), ["a"]),
        merges.toDF("b", "new_b"),
        ["b"],
    )
    without_self_loops = relabelled.filter(col("new_a") != col("new_b"))
    return without_self_loops.select(
        least("new_a", "new_b").alias("a"), greatest("new_a", "new_b").alias("b")
    ).distinct()
