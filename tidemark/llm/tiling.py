"""Partition candidate groups (bundles) of sets into bounded-size tiles, pruning unnecessary comparisons.

Each bundle is split into chunks, with one tile per chunk pair, which is quadratic for a hot group of near-duplicates.
To avoid that, the sets in a hot group are first compared with a representative set, the pivot, and those similar to it
form a cluster (the ``circle`` column). More pivots are chosen while the remainder is still hot. Sets in one cluster
are known to be connected and are never compared, nor are sets from two clusters too dissimilar to contain a match. A
bundle's largest clusters, its *cores*, therefore get dedicated chunks, separate from those of the remaining sets.
"""

from __future__ import annotations

from fractions import Fraction
from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    bitwise_not,
    ceil,
    coalesce,
    col,
    collect_list,
    count_if,
    desc,
    explode,
    expr,
    flatten,
    greatest,
    least,
    lit,
    pmod,
    row_number,
    sequence,
    shiftleft,
    signum,
    size,
    struct,
    when,
    xxhash64,
)

from tidemark.llm.runtime import Workspace
from tidemark.operators.joins import lookup

# A set's weight is its shingle count plus this overhead, which bounds both the pair count and memory of a tile.
_SET_OVERHEAD_WEIGHT = 256

# A bundle with more chunks than this is a hot group. For smaller ones, comparing all tiles is cheaper than clustering.
_HOT_GROUP_CHUNKS = 8

# Maximum number of pivots per hot group and cores per bundle. All remaining sets are compared in tiles.
_MAX_CORES = 8

# Shrink chunks so that each task gets several, down to a minimum chunk weight.
_CHUNKS_PER_TASK = 4
_MIN_CHUNK_WEIGHT = 25_000

_UNCLUSTERED = -1


class Tiling(NamedTuple):
    """Sets co-located by tile (``tiles``) and each clustered ``set`` with its ``root`` and ``links`` (``circles``)."""

    tiles: DataFrame
    circles: DataFrame


def plan_tiles(
    workspace: Workspace,
    sets: DataFrame,
    bundles: DataFrame,
    similarity: Fraction,
    closeness: Fraction,
    chunk_weight: int,
) -> Tiling:
    """Plan tiles so that any two sets in a bundle that reach ``similarity`` share a tile, unless they share a cluster.

    Cluster members have a Jaccard similarity of at least ``closeness`` with the pivot, which is their ``root``.
    A set belongs to at most one cluster, and ``links`` counts the documents in that cluster's other sets.
    """
    sets = sets.select("set", "n_shingles", "copies", "tokens")
    members = bundles.withColumn(
        "weight", least(col("n_shared") + _SET_OVERHEAD_WEIGHT, lit(chunk_weight))
    )
    target_chunks = _CHUNKS_PER_TASK * int(
        sets.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    target_weight = (members.agg(F.sum("weight")).first()[0] or 0) // target_chunks
    chunk_weight = min(chunk_weight, max(target_weight, _MIN_CHUNK_WEIGHT))
    members = members.withColumn("weight", least("weight", lit(chunk_weight)))

    clusters = _build_pivot_clusters(
        workspace, sets, members, closeness, _HOT_GROUP_CHUNKS * chunk_weight
    )
    members = lookup(members, clusters.select("set", "circle"), ["set"])
    groups = workspace.store(_build_chunk_groups(members, chunk_weight), "camps")
    groups = workspace.store(
        _with_partner_chunks(
            groups, _find_prunable_core_pairs(groups, clusters, sets, similarity)
        ),
        "partners",
    )
    chunked = _assign_chunks(members, groups)
    cluster_sizes = clusters.groupBy("circle").agg(F.sum("copies").alias("documents"))
    return Tiling(
        _assign_tiles(lookup(chunked, sets, ["set"], "inner")),
        lookup(clusters, cluster_sizes, ["circle"]).selectExpr(
            "set", "circle AS root", "documents - copies AS links"
        ),
    )


def _build_pivot_clusters(
    workspace: Workspace,
    sets: DataFrame,
    members: DataFrame,
    closeness: Fraction,
    hot_group_weight: int,
) -> DataFrame:
    """Map each ``set`` near a pivot to that pivot (``circle``). ``beyond`` counts its tokens absent from the pivot."""
    clusters = sets.selectExpr(
        "set", "n_shingles", "copies", "set AS circle", "0L AS beyond"
    ).limit(0)
    fewest_rare_shingles = F.min(struct("n_rarer", "set"))["set"]
    for _ in range(_MAX_CORES):
        unclustered = lookup(members, clusters.select("set"), ["set"], "left_anti")
        totals = unclustered.groupBy("bundle").agg(
            F.sum("weight").alias("total"), fewest_rare_shingles.alias("pivot")
        )
        hot_groups = workspace.store(
            totals.filter(col("total") > hot_group_weight), "crowds"
        )
        if hot_groups.isEmpty():
            break
        new_clusters = _assign_to_pivots(
            workspace, sets, unclustered, hot_groups, closeness
        )
        clusters = clusters.unionByName(new_clusters)
        if new_clusters.filter("set != circle").isEmpty():
            break
    return clusters


def _assign_to_pivots(
    workspace: Workspace,
    sets: DataFrame,
    members: DataFrame,
    hot_groups: DataFrame,
    closeness: Fraction,
) -> DataFrame:
    """Assign sets to pivots that meet ``closeness``, choosing the largest hot group if several pivots match."""
    pivots = sets.selectExpr(
        "set AS pivot", "n_shingles AS pivot_shingles", "tokens AS pivot_tokens"
    )
    pivots = workspace.store(
        lookup(pivots, hot_groups, ["pivot"], "left_semi"), "pivots"
    )
    pairs = (
        lookup(members, hot_groups, ["bundle"], "inner")
        .groupBy("set", "pivot")
        .agg(F.max("total").alias("total"))
    )
    pairs = lookup(lookup(pairs, sets, ["set"], "inner"), pivots, ["pivot"], "inner")

    numerator, denominator = closeness.as_integer_ratio()
    overlap = size(array_intersect("tokens", "pivot_tokens")).cast("bigint")
    matches = pairs.filter(
        overlap * (numerator + denominator)
        >= expr("n_shingles + pivot_shingles") * numerator
    )
    candidate = struct(
        "total",
        col("pivot").alias("circle"),
        (size("tokens") - overlap).alias("beyond"),
    )
    assigned = matches.groupBy("set", "n_shingles", "copies").agg(
        F.max(candidate).alias("choice")
    )
    return workspace.store(
        assigned.select(
            "set", "n_shingles", "copies", "choice.circle", "choice.beyond"
        ),
        "circles",
    )


def _build_chunk_groups(members: DataFrame, chunk_weight: int) -> DataFrame:
    """Split each multi-chunk bundle into chunk groups (``camp``): one per core and one for the remaining sets.

    Each group spans ``n_chunks`` chunks, starting at index ``first``.
    """
    window = Window.partitionBy("bundle")
    cluster = col("circle")
    weight = F.sum("weight")
    is_core = cluster.isNotNull() & (
        row_number().over(window.orderBy(desc("weight"), cluster)) <= _MAX_CORES
    )
    totals = members.groupBy("bundle", "circle").agg(weight.alias("weight"))
    totals = totals.withColumns(
        {
            "camp": when(is_core, cluster).otherwise(_UNCLUSTERED),
            "total": weight.over(window),
        }
    )
    groups = totals.filter(col("total") > chunk_weight).groupBy("bundle", "camp")
    groups = groups.agg(ceil(weight / chunk_weight).alias("n_chunks"))
    offset = F.sum("n_chunks").over(window.orderBy("camp")) - col("n_chunks")
    return groups.withColumns(
        {"first": offset, "n_cores": count_if(col("camp") != _UNCLUSTERED).over(window)}
    )


def _find_prunable_core_pairs(
    groups: DataFrame, clusters: DataFrame, sets: DataFrame, similarity: Fraction
) -> DataFrame:
    """Return the core pairs (``camp``, ``other``) whose sets cannot reach ``similarity``.

    The overlap of two sets is bounded by the overlap of their pivots plus each set's tokens absent from its pivot.
    """
    cores = groups.filter((col("camp") != _UNCLUSTERED) & (col("n_cores") > 1)).select(
        "bundle", "camp"
    )
    if cores.isEmpty():
        return cores.toDF("camp", "other").limit(0)
    bounds = clusters.groupBy(col("circle").alias("set")).agg(
        F.min("n_shingles"), F.max("beyond")
    )
    bounds = bounds.join(sets.select("set", "tokens"), "set")
    pairs = (
        cores.join(cores.toDF("bundle", "other"), "bundle")
        .select("camp", "other")
        .distinct()
    )
    for side in ("camp", "other"):
        pairs = lookup(
            pairs,
            bounds.toDF(side, f"{side}_least", f"{side}_beyond", f"{side}_tokens"),
            [side],
            "inner",
        )

    numerator, denominator = similarity.as_integer_ratio()
    max_overlap = expr(
        "size(array_intersect(camp_tokens, other_tokens)) + camp_beyond + other_beyond"
    )
    below_threshold = (
        max_overlap * (numerator + denominator)
        < expr("camp_least + other_least") * numerator
    )
    return pairs.filter(below_threshold).select("camp", "other")


def _with_partner_chunks(groups: DataFrame, prunable_pairs: DataFrame) -> DataFrame:
    """Add a ``partners`` column listing the chunks that each chunk in the group must be compared with."""
    chunks = sequence("first", col("first") + col("n_chunks") - 1)
    pairs = groups.join(
        groups.select("bundle", col("camp").alias("other"), chunks.alias("chunks")),
        "bundle",
    )
    needs_comparison = (col("camp") != col("other")) | (col("camp") == _UNCLUSTERED)
    partners = flatten(collect_list(when(needs_comparison, col("chunks")))).alias(
        "partners"
    )
    return (
        pairs.join(prunable_pairs, ["camp", "other"], "left_anti")
        .groupBy(*groups.columns)
        .agg(partners)
    )


def _assign_chunks(members: DataFrame, groups: DataFrame) -> DataFrame:
    """Add ``chunk`` and ``partners`` columns. A bundle without chunk groups is a single chunk compared with itself."""
    cores = groups.select("bundle", col("camp").alias("circle"), "camp")
    joined = lookup(
        lookup(members, cores, ["bundle", "circle"]).fillna({"camp": _UNCLUSTERED}),
        groups,
        ["bundle", "camp"],
    )
    chunk = coalesce(col("first") + pmod(xxhash64("set"), "n_chunks"), lit(0))
    return joined.withColumns(
        {"chunk": chunk, "partners": coalesce("partners", array(chunk))}
    )


def _assign_tiles(members: DataFrame) -> DataFrame:
    """Replicate each member to every tile of its chunk. Unclustered sets get a unique cluster id in ``circle``."""
    chunk = col("chunk")
    tiled = members.withColumn("other", explode("partners")).select(
        "bundle",
        (shiftleft(least("chunk", "other"), 32) + greatest("chunk", "other")).alias(
            "tile"
        ),
        signum(chunk - col("other")).alias("side"),
        coalesce("circle", bitwise_not("set")).alias("circle"),
        *("set", "n_shingles", "copies", "tokens", "places"),
    )
    return tiled.repartition("bundle", "tile").sortWithinPartitions(
        "bundle", "tile", "n_shingles", "set"
    )
