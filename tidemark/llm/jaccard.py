"""Exact Jaccard similarity join on word shingles, grouping linked documents into connected components.

1. Count each shingle's document frequency. A shingle that occurs once cannot match, so documents with too many
   unique shingles are pruned immediately. The rest keep only their shared shingles, rarest first.
2. Collapse documents with the same size and shared shingles, which match identically, into one set with a copy count.
3. Build posting lists over the set prefixes, one per shingle and size band, and bundle them by minimum set id.
   Near-duplicates share almost all their lists, so a set is shuffled to a few bundles instead of to every list.
4. Split each bundle into tiles of bounded size and join each tile using set-relation skipping. A tile emits a
   spanning forest and a link count per set, never the individual pairs.

In a large cluster of near-duplicates, only sets far from the pivots need tiles. Jaccard distance is a metric, so
all sets within half the distance threshold of a pivot are linked to each other, and all sets within the full
threshold are at least connected through the pivot.

Shingles are compared by 64-bit hashes.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import partial
from itertools import batched, groupby, pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    first,
    floor,
    lit,
    log2,
    monotonically_increasing_id,
    posexplode,
    sequence,
    struct,
    when,
)
from pyspark.sql.types import StructType

from tidemark.llm.arrays import (
    argsort_hashes,
    to_list_array,
    unpack_list_array,
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
    run_lengths,
    run_starts,
)
from tidemark.llm.corpus_counts import DocumentBlock, Corpus, PartitionConfig
from tidemark.llm.identity import document_key
from tidemark.llm.runtime import Batches, Workspace, map_batches, store
from tidemark.llm.set_skipping import JaccardThreshold, Tile
from tidemark.llm.tiling import plan_tiles
from tidemark.llm.words import ngram_hashes
from tidemark.operators.components import connected_components
from tidemark.operators.joins import lookup
from tidemark.operators.prefilter import likely_in

_BANDS_PER_OCTAVE = 8


@dataclass(frozen=True)
class JaccardJoin:
    """Links documents whose sets of ``shingle_words``-word shingles meet the Jaccard ``similarity`` threshold.

    Words are ASCII-lower-cased. A text shorter than one shingle forms a single shingle; null or blank text has none
    and never matches. Long texts are shingled in full within a single task. ``chunk_weight`` (about half the shingle
    count of the largest tile) and ``layout`` do not affect results.
    """

    shingle_words: int = 5
    similarity: float = 0.8
    chunk_weight: int = 400_000
    layout: PartitionConfig = PartitionConfig()

    def __post_init__(self) -> None:
        if self.shingle_words < 1 or not 0 < self.similarity <= 1:
            raise ValueError(
                "shingle_words must be positive and similarity must lie in (0, 1]"
            )

    @property
    def _fraction(self) -> Fraction:
        return Fraction(self.similarity).limit_denominator(10**6)

    def components(
        self, docs: DataFrame, id_col: str = "doc_id", text_col: str = "text"
    ) -> DataFrame:
        """Return the id, ``n_shingles``, ``component_id`` and ``n_links`` (number of linked rows) of each input row.

        The component id is the minimum id in the connected component, including the row's own; null ids sort last.
        Repeated rows link like any other duplicates. Other columns are ignored, and empty input gives an empty result.
        """
        return self._components(
            docs, col(id_col), col(text_col), count_links=True
        ).withColumnRenamed("id", id_col)

    def groups(
        self, docs: DataFrame, id_col: str = "doc_id", text_col: str = "text"
    ) -> DataFrame:
        """Return ``components`` without ``n_links``, avoiding comparisons within loose near-duplicate clusters."""
        return self._components(
            docs, col(id_col), col(text_col), count_links=False
        ).withColumnRenamed("id", id_col)

    def keep_one(
        self, docs: DataFrame, id_col: str = "doc_id", text_col: str = "text"
    ) -> DataFrame:
        """Return the row with the minimum id in each component, preserving all columns regardless of their names.

        Ties on id are broken by text hash, and rows with the same id and text are treated as one.

        Only keys with rows to drop are materialised. Texts are not shuffled if those keys fit within the session's
        broadcast threshold, and are shuffled once otherwise.
        """
        key = document_key(id_col, text_col)
        groups = self._components(docs, key, col(text_col), count_links=False)
        keys = groups.groupBy("id", expr("id = component_id").alias("stays"))
        duplicate_keys = store(
            keys.count().filter("NOT stays OR count > 1").drop("count"), "losing"
        )
        retained_keys = duplicate_keys.filter("stays")

        rows = docs.select(key.alias("id"), struct("*").alias("row"))
        deduped = lookup(
            likely_in(rows, retained_keys, ["id"]), retained_keys, ["id"], "left_semi"
        ).dropDuplicates(["id"])
        return (
            lookup(rows, duplicate_keys, ["id"], "left_anti")
            .unionByName(deduped)
            .select("row.*")
        )

    def _components(
        self, docs: DataFrame, doc_id: Column, text: Column, count_links: bool
    ) -> DataFrame:
        threshold = JaccardThreshold(self._fraction)
        with Workspace() as workspace:
            with Workspace() as count_workspace:
                corpus = Corpus(count_workspace, docs, doc_id, text, self.layout)
                frequencies = corpus.count(partial(_count_shingles, self.shingle_words))
                schema = StructType.fromDDL(
                    "n_shingles bigint, fingerprint binary, tokens array<bigint>"
                )
                schema.add("id", corpus.tag_type)
                shared = corpus.map(
                    [frequencies],
                    partial(_find_shared_shingles, self.shingle_words, threshold),
                    schema,
                )
                documents = workspace.store(shared, "shingles")

            grouped = documents.filter(col("fingerprint").isNotNull()).groupBy(
                "fingerprint", "n_shingles"
            )
            sets = grouped.agg(
                count("*").alias("copies"),
                F.min("id").alias("id"),
                first("tokens").alias("tokens"),
            )
            sets = sets.withColumns(
                {
                    "set": monotonically_increasing_id(),
                    "n_shared": F.size("tokens").cast("long"),
                }
            )
            sets = workspace.store(sets, "sets")

            bundles = workspace.store(self._bundles(sets), "bundles")
            pivot_threshold = (
                (1 + self._fraction) / 2 if count_links else self._fraction
            )
            tiles, pivot_edges = plan_tiles(
                workspace,
                sets,
                bundles,
                self._fraction,
                pivot_threshold,
                self.chunk_weight,
            )
            forest = map_batches(
                tiles,
                partial(_join_tiles, threshold),
                "set bigint, root bigint, links bigint",
            )
            set_labels = self._verdicts(
                sets.drop("tokens"),
                workspace.store(forest.unionByName(pivot_edges), "forest"),
            )

            columns = ["id", "n_shingles", "fingerprint"]
            candidates = lookup(
                documents.select(*columns), set_labels, ["fingerprint"], "inner"
            )
            pruned = documents.filter(col("fingerprint").isNull()).select(*columns)
            result = candidates.unionByName(pruned, allowMissingColumns=True).fillna(
                {"n_links": 0}
            )
            component = when(col("n_links") > 0, col("least_id")).otherwise(col("id"))
            result = result.select(
                "id", "n_shingles", component.alias("component_id"), "n_links"
            )
            return store(
                result if count_links else result.drop("n_links"), "components"
            )

    def _bundles(self, sets: DataFrame) -> DataFrame:
        """Return one row per ``set`` and ``bundle`` containing it, with the prefix positions the set probes there.

        A pair is assigned to the size band of its larger set. A set therefore probes its own band, and is indexed in
        every larger band it can still match given the shingles remaining at each position. ``n_rarer`` is the number
        of its shingles that precede all of the bundle's shingles.
        """
        num, denom = self._fraction.as_integer_ratio()
        prefix_length = expr(
            f"n_shared - (n_shingles * {num} + {denom - 1}) div {denom} + 1"
        ).cast("int")
        max_match_size = expr(
            f"greatest(n_shingles, (n_shared - place) * {num + denom} div {num} - n_shingles)"
        )

        def size_band(size: Column | str) -> Column:
            return floor(log2(size) * _BANDS_PER_OCTAVE)

        prefixes = sets.select(
            "*", posexplode(F.slice("tokens", 1, prefix_length)).alias("place", "token")
        )
        entries = prefixes.withColumn(
            "band",
            explode(sequence(size_band("n_shingles"), size_band(max_match_size))),
        )
        probe_position = when(col("band") == size_band("n_shingles"), col("place"))
        n_rarer = expr("n_shingles - n_shared + place").alias("n_rarer")
        entries = entries.select(
            "token", "band", "set", "n_shared", n_rarer, probe_position.alias("place")
        )

        posting_lists = entries.groupBy("token", "band").agg(
            F.min("set").alias("bundle"),
            ((count("*") > 1) & (count("place") > 0)).alias("has_pairs"),
        )
        candidates = lookup(
            entries, posting_lists.filter("has_pairs"), ["token", "band"], "inner"
        )
        return candidates.groupBy("set", "n_shared", "bundle").agg(
            collect_list("place").alias("places"), F.min("n_rarer").alias("n_rarer")
        )

    def _verdicts(self, sets: DataFrame, forest: DataFrame) -> DataFrame:
        """Return each set's per-document link count (``n_links``) and its component's minimum id (``least_id``)."""
        labels = connected_components(
            forest.filter("set != root"), "set", "root"
        ).withColumnRenamed("node", "set")
        link_counts = forest.groupBy("set").agg(F.sum("links").alias("links"))

        # The intersection of two documents in the same set is exactly their shared shingles.
        num, denom = self._fraction.as_integer_ratio()
        copies_match = col("n_shared") * (num + denom) >= col("n_shingles") * 2 * num
        n_links = coalesce("links", lit(0)) + when(
            copies_match, col("copies") - 1
        ).otherwise(0)
        labelled = sets.join(labels, "set", "left").join(link_counts, "set", "left")
        labelled = labelled.withColumns(
            {"n_links": n_links, "component": coalesce("component", "set")}
        )
        min_ids = labelled.groupBy("component").agg(F.min("id").alias("least_id"))
        return lookup(labelled, min_ids, ["component"]).select(
            "fingerprint", "n_links", "least_id"
        )


def _extract_shingles(
    words: int, block: DocumentBlock
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct (shingle hash, document index) pairs, sorted by hash."""
    counts = np.maximum(block.lengths - words + 1, block.lengths > 0)
    hashes = ngram_hashes(block.hashes, block.lengths, words)[
        concat_ranges(np.cumsum(block.lengths) - counts, counts)
    ]
    order = argsort_hashes(hashes)
    hashes = hashes[order]
    doc_indices = parent_indices(counts)[order]
    distinct = run_starts(hashes) | run_starts(doc_indices)
    return hashes[distinct], doc_indices[distinct]


def _count_shingles(words: int, block: DocumentBlock) -> tuple[np.ndarray, np.ndarray]:
    hashes, _ = _extract_shingles(words, block)
    starts = run_starts(hashes)
    return hashes[starts], run_lengths(starts)


def _find_shared_shingles(
    words: int, threshold: JaccardThreshold, block: DocumentBlock, elsewhere: np.ndarray
) -> pa.Table:
    hashes, doc_indices = _extract_shingles(words, block)
    local_counts = run_lengths(run_starts(hashes))
    frequencies = np.repeat(local_counts + elsewhere, local_counts)
    sizes = np.bincount(doc_indices, minlength=len(block.lengths))
    n_shared = np.bincount(doc_indices[frequencies > 1], minlength=len(sizes))
    n_shared[n_shared < threshold.least_size(sizes)] = 0
    keep_mask = (frequencies > 1) & (n_shared[doc_indices] > 0)

    # A token's high bits encode its frequency (four buckets per power of two), so rare shingles sort first.
    mantissas, exponents = np.frexp(frequencies[keep_mask])
    tokens = (4 * exponents + 8 * mantissas).astype(np.int64) << 55 | (
        hashes[keep_mask] >> np.uint64(9)
    ).view(np.int64)
    tokens = tokens[np.lexsort((tokens, doc_indices[keep_mask]))]
    fingerprints = [
        xxhash.xxh3_128_digest(tokens[start:stop], seed=size) if stop > start else None
        for size, (start, stop) in zip(
            sizes.tolist(), pairwise(lengths_to_offsets(n_shared).tolist())
        )
    ]
    return pa.table(
        {
            "n_shingles": sizes,
            "fingerprint": pa.array(fingerprints, pa.binary()),
            "tokens": to_list_array(tokens, n_shared),
            "id": block.tags,
        }
    )


def _join_tiles(threshold: JaccardThreshold, batches: Batches) -> Batches:
    tiles = (
        pa.concat_batches([run for _, run in runs])
        for _, runs in groupby(_split_batches_by_tile(batches), lambda x: x[0])
    )
    for forests in batched(
        (_build_spanning_forest(threshold, members) for members in tiles), 256
    ):
        yield pa.record_batch(
            list(np.concatenate(forests, axis=1)), ["set", "root", "links"]
        )


def _split_batches_by_tile(
    batches: Batches,
) -> Iterator[tuple[tuple[int, int], pa.RecordBatch]]:
    for batch in batches:
        bundles = batch["bundle"].to_numpy()
        tiles = batch["tile"].to_numpy()
        for start, stop in pairwise(
            [*np.flatnonzero(run_starts(bundles) | run_starts(tiles)), len(batch)]
        ):
            yield (bundles[start], tiles[start]), batch[start:stop]


def _build_spanning_forest(
    threshold: JaccardThreshold, members: pa.RecordBatch
) -> np.ndarray:
    """Return the set id, root set id and linked document count for each set with links in this tile."""
    set_ids, sizes, copies, sides = (
        members[name].to_numpy() for name in ("set", "n_shingles", "copies", "side")
    )
    tile = Tile(sizes, *unpack_list_array(members["tokens"]), threshold)
    positions, n_positions = unpack_list_array(members["places"])
    probe_mask = np.zeros(len(tile.tokens), bool)
    probe_mask[tile.starts[parent_indices(n_positions)] + positions] = True

    roots = np.arange(len(set_ids))
    link_counts = np.zeros(len(set_ids), np.int64)
    group_labels = [members["circle"].to_numpy(), *([sides] if sides.any() else [])]
    for member, neighbours in tile.links(probe_mask, *group_labels):
        link_counts[member] += copies[neighbours].sum()
        link_counts[neighbours] += copies[member]
        merge_mask = np.zeros(len(set_ids), bool)
        merge_mask[roots[neighbours]] = True
        roots[merge_mask[roots]] = roots[member]
    return np.array([set_ids, set_ids[roots], link_counts])[:, link_counts > 0]
