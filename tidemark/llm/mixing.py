"""Weighted source mixing by capped water-filling, using only built-in Spark functions.

Each source is allocated a share of the budget proportional to its weight. A source that would need more than
``max_epochs`` epochs is capped, and its shortfall is redistributed by weight until every target is feasible.
A target of 2.4 epochs means two copies of every document, plus a third copy of a seeded sample worth 0.4 epochs.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from itertools import pairwise

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    arrays_zip,
    coalesce,
    col,
    count_if,
    explode,
    floor,
    get,
    inline,
    isnull,
    least,
    lit,
    shiftright,
    shiftrightunsigned,
    struct,
    try_divide,
    when,
    xxhash64,
)

from tidemark.llm.runtime import Workspace, store
from tidemark.llm.words import word_count
from tidemark.operators.joins import lookup
from tidemark.operators.ranking import rank_among

# Low bits dropped from the 63-bit sampling hash (``draw``) at each level, from a single bucket to one bucket per hash.
_BUCKET_BITS = (63, 55, 47, 0)


def assign_cyclic_weights(
    docs: DataFrame, cycle: Sequence[float], source_col: str = "source"
) -> DataFrame:
    """Return a ``weight`` per ``source``, repeating ``cycle`` over the sources in code point order, nulls last."""
    sources = docs.select(_source_key(source_col).alias("key")).distinct()
    weights = array(*(lit(float(weight)) for weight in cycle))
    ranked = rank_among(sources, sources, [], "key")
    return ranked.select(
        "key.source",
        get(weights, (col("below") % len(cycle)).cast("int")).alias("weight"),
    )


def plan_mix(
    docs: DataFrame,
    weights: DataFrame | Mapping[str | None, float],
    max_epochs: float = 3.0,
    budget_share: float = 1.0,
    seed: int = 0,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
    carry: Sequence[str] | None = None,
) -> DataFrame:
    """Return one row per document: the full input ``row``, its ``size`` in words and its ``copies`` in the mix.

    ``source_size`` and ``target`` describe its source. The budget is ``budget_share`` of all words; if the caps total
    less, every weighted source contributes its cap. Each source's output is within half a document of its target.

    If ``carry`` is set, ``row`` has only those columns. They are materialized with the sizes, so texts are read once.

    Sampling depends only on the seed, ids and texts. A null text has size 0, null is a valid source, and sources
    with no positive weight or no words are excluded from the mix. Rows with the same id and text are sampled
    together, and long texts are never truncated. Other columns may have any name, and empty input gives an empty
    result.
    """
    if max_epochs <= 0 or budget_share < 0:
        raise ValueError(
            "max_epochs must be positive and budget_share must not be negative"
        )
    if isinstance(weights, Mapping):
        weights = _build_weight_table(docs, weights)
    hashed = docs.select(
        struct(*(carry or ["*"])).alias("row"),
        _source_key(source_col).alias("key"),
        word_count(text_col).alias("size"),
        shiftrightunsigned(xxhash64(lit(seed), id_col, text_col), 1).alias("draw"),
    )
    if carry:
        hashed = store(hashed, "sizes")
    with Workspace() as workspace:
        sizes = (
            hashed.drop("row")
            if carry
            else workspace.store(hashed.drop("row"), "sizes")
        )
        sources = workspace.store(_join_source_weights(sizes, weights), "sources")
        quotas = store(
            _compute_quotas(sizes, water_fill(sources, max_epochs, budget_share)),
            "quotas",
        )

    copies = col("epochs") + (col("draw") <= col("last_draw")).cast("bigint")
    return lookup(hashed, quotas, ["key"]).select(
        "row", "size", "source_size", "target", copies.alias("copies")
    )


def repeat_rows(plan: DataFrame) -> DataFrame:
    """Build the mixed corpus from a ``plan_mix`` result by emitting each input row, unchanged, ``copies`` times."""
    return plan.select(
        "row", explode(array_repeat(lit(0), col("copies").cast("int")))
    ).select("row.*")


def water_fill(sources: DataFrame, max_epochs: float, budget_share: float) -> DataFrame:
    """Add a ``target`` word count to each source, based on its ``source_size`` and ``weight``.

    The level is the number of words per unit of weight. Each iteration caps the sources that exceed their limit, then
    raises the level until the others absorb the remaining budget. It collects one row regardless of the source count.
    """
    cap = col("source_size") * float(max_epochs)
    weight = col("weight")
    level, n_clamped = 0.0, -1
    while True:
        exceeds_cap = weight * level > cap
        totals = sources.agg(
            count_if(exceeds_cap).alias("clamped"),
            (
                F.sum("source_size") * budget_share
                - F.sum(when(exceeds_cap, cap).otherwise(0.0))
            ).alias("left"),
            F.sum(when(~exceeds_cap, weight)).alias("free_weight"),
        ).first()
        if totals.clamped == n_clamped or not totals.free_weight:
            return sources.withColumn("target", least(cap, weight * level))
        level = max(level, totals.left / totals.free_weight)
        n_clamped = totals.clamped


def _source_key(source_col: str) -> Column:
    """Build a null-safe join key for the source that sorts nulls last."""
    return struct(isnull(source_col).alias("missing"), col(source_col).alias("source"))


def _build_weight_table(
    docs: DataFrame, weights: Mapping[str | None, float]
) -> DataFrame:
    sources = array(*map(lit, weights)).cast("array<string>").alias("source")
    values = array(*map(lit, weights.values())).cast("array<double>").alias("weight")
    return docs.sparkSession.range(1).select(inline(arrays_zip(sources, values)))


def _join_source_weights(sizes: DataFrame, weights: DataFrame) -> DataFrame:
    valid = weights.filter((col("weight") > 0) & (col("weight") < float("inf")))
    totals = valid.groupBy(_source_key("source").alias("key")).agg(
        F.sum("weight").cast("double").alias("weight")
    )
    sources = sizes.groupBy("key").agg(F.sum("size").alias("source_size"))
    return sources.join(totals, "key", "left").fillna({"weight": 0.0})


def _compute_quotas(sizes: DataFrame, targets: DataFrame) -> DataFrame:
    """Compute each source's full ``epochs`` and the inclusive hash cutoff (``last_draw``) for its fractional epoch.

    Documents are sampled in hash order. Word totals over progressively finer buckets locate the cutoff document, so
    each task sees only a small part of a large source. That document is included if more than half of it fits.
    """
    epochs = coalesce(floor(try_divide("target", "source_size")), lit(0))
    targets = targets.withColumns(
        {"epochs": epochs, "fraction": col("target") - epochs * col("source_size")}
    )

    cutoffs = targets.select(
        "key", lit(0).cast("bigint").alias("bucket"), col("fraction").alias("room")
    )
    preceding_words = F.sum("words").over(
        Window.partitionBy("key").orderBy("bucket")
    ) - col("words")
    for coarse_shift, fine_shift in pairwise(_BUCKET_BITS):
        bucketed = sizes.withColumn("bucket", shiftright("draw", coarse_shift))
        candidates = lookup(bucketed, cutoffs.drop("words"), ["key", "bucket"], "inner")
        buckets = candidates.groupBy(
            "key", "room", shiftright("draw", fine_shift).alias("bucket")
        )
        bucket_totals = buckets.agg(F.sum("size").alias("words")).withColumn(
            "room", col("room") - preceding_words
        )
        cutoffs = bucket_totals.filter(
            (col("room") > 0) & (col("room") <= col("words"))
        )

    max_hash = col("bucket") - (col("room") <= col("words") / 2).cast("bigint")
    return targets.join(
        cutoffs.select("key", max_hash.alias("last_draw")), "key", "left"
    ).fillna({"last_draw": -1})
