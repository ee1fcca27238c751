"""Line-level near-duplicate removal by relative edit distance.

Exact duplicates are collapsed first. Candidate pairs of distinct lines then come from the buckets of ``segment_index``
and are verified with the banded bit-parallel algorithm in ``edit_distance``. The large joins carry only hashes and
numbers; each text is fetched once per tile that needs it (see ``pair_tiles``).
"""

from __future__ import annotations

import string
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_except,
    array_join,
    array_size,
    bit_or,
    call_function,
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    explode,
    expr,
    first,
    get,
    greatest,
    isnull,
    least,
    length,
    lit,
    ltrim,
    min_by,
    monotonically_increasing_id,
    posexplode,
    sequence,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from tidemark.llm.edit_bound import EditBound
from tidemark.llm.edit_distance import bigram_parity_signature, may_be_within_distance
from tidemark.llm.identity import document_key
from tidemark.llm.pair_tiles import find_matching_pairs
from tidemark.llm.runtime import Workspace, releasing_shuffles, store
from tidemark.llm.segment_index import SegmentIndex
from tidemark.operators.joins import lookup
from tidemark.operators.prefilter import likely_in
from tidemark.session import run_concurrently

# Lines with the same 128-bit fingerprint are treated as identical.
_FINGERPRINT_COLUMNS = ["hash", "second_hash"]

_ENTRY_FIELDS = ["number", "length", "parity", "first", "last"]

# Small pages enable page skipping when filtering by length. The data is too short-lived to justify heavy compression.
_LINE_WRITE_OPTIONS = {
    "parquet.page.row.count.limit": "2000",
    "parquet.compression.codec.zstd.level": "1",
}

# A subgroup (the ``squad`` column) holds one line per bit of a 64-bit mask.
_SUBGROUP_BITS = 6

# Maximum number of probes to pair with a segment at once. Above this, it is cheaper to try the earliest line first.
_PAIRING_BATCH_SIZE = 64

# For buckets with at most this many lines, trying the earliest line first saves nothing.
_FEW_LINES = 3


@dataclass(frozen=True)
class LineDedup:
    """Deduplicates lines of any length. Two lines match if their edit distance is within ``bound``.

    Lines are split on line feeds, numbered from 0 and ordered by document id (nulls last), then by line number. Blank
    lines never match. Buckets that would produce more than ``crowd_lines`` candidate pairs per line are reindexed,
    which does not affect which lines match or are removed.
    """

    bound: EditBound = EditBound()
    crowd_lines: int = 128

    def apply(
        self, docs: DataFrame, id_col: str = "doc_id", text_col: str = "text"
    ) -> DataFrame:
        """Remove every line that matches an earlier one, so that no two remaining lines match.

        Returns one row per input row: its id, the remaining text, ``n_lines``, ``n_removed`` and the list of
        ``removed`` lines, each with its ``distance`` to an earlier line and that line's position. If several earlier
        lines match, any of them may be reported.

        A null text stays null and has no lines. Rows with the same id are ordered by text hash; rows with the same id
        and text count as one document and get the same result. Other columns are ignored, and empty input gives an
        empty result. Long lines are not truncated; a comparison costs the line's length times the edit distance.
        """
        texts = docs.select(
            document_key(id_col, text_col).alias("doc"), col(text_col).alias("text")
        )
        with releasing_shuffles(docs.sparkSession), Workspace(
            _LINE_WRITE_OPTIONS
        ) as line_cache, Workspace() as workspace:
            lines = line_cache.store(self._distinct_lines(texts), "lines")
            exact_duplicates, near_duplicates = run_concurrently(
                docs.sparkSession,
                lambda: workspace.store(
                    _find_exact_duplicate_lines(texts, lines), "copies"
                ),
                lambda: self._earlier_matches(workspace, lines),
            )
            removed = store(
                _group_removals_by_document(
                    exact_duplicates.unionByName(near_duplicates)
                ),
                "removed-lines",
            )

        retained_line_nos = array_except(
            sequence(lit(0), size("parts") - 1), col("removed.line_no")
        )
        deduped_text = array_join(
            transform(retained_line_nos, lambda line_no: get("parts", line_no)), "\n"
        )
        removed_or_empty = coalesce(
            "removed", array().cast(removed.schema["removed"].dataType)
        )
        joined = lookup(texts, removed, ["doc"]).withColumn(
            "parts", split("text", "\n")
        )
        return joined.select(
            col("doc.id").alias(id_col),
            when(isnull("removed"), col("text"))
            .otherwise(deduped_text)
            .alias(text_col),
            coalesce(array_size("parts"), lit(0)).cast("bigint").alias("n_lines"),
            size(removed_or_empty).cast("bigint").alias("n_removed"),
            removed_or_empty.alias("removed"),
        )

    def links(
        self, docs: DataFrame, id_col: str = "doc_id", text_col: str = "text"
    ) -> DataFrame:
        """Return the full edit-distance self-join of distinct lines, as ``line``, ``earlier_line``, ``distance``."""
        texts = docs.select(
            document_key(id_col, text_col).alias("doc"), col(text_col).alias("text")
        )
        with Workspace(_LINE_WRITE_OPTIONS) as line_cache, Workspace() as workspace:
            lines = line_cache.store(self._distinct_lines(texts), "lines")
            candidates, index_pairs, entries = self._meetings(workspace, lines)
            entries = self._without_crowds(
                workspace, candidates, entries, settled=candidates.limit(0)
            )
            pairs = (
                self._pairs(workspace, entries, entries)
                .union(index_pairs.drop("shared"))
                .distinct()
            )
            matches = find_matching_pairs(
                workspace.store(pairs, "pairs"), candidates, self.bound
            )
            return store(
                _replace_line_numbers("line", matches, candidates), "line-links"
            )

    def _distinct_lines(self, texts: DataFrame) -> DataFrame:
        is_non_blank = ltrim("line", lit(string.whitespace)) != ""
        non_blank = (
            _explode_lines(texts)
            .filter(is_non_blank)
            .withColumn("length", length("line"))
        )

        # Grouping by length first writes the lines in length order, so scans that filter by length can skip pages.
        lines = non_blank.groupBy("length", *_FINGERPRINT_COLUMNS).agg(
            F.min("place").alias("place"),
            count("*").alias("copies"),
            first("line").alias("line"),
        )
        return lines.withColumn("number", monotonically_increasing_id())

    def _meetings(
        self, workspace: Workspace, lines: DataFrame
    ) -> tuple[DataFrame, DataFrame, DataFrame]:
        """Return the candidate lines, renumbered by position, with their prefiltered pairs and index entries."""
        with Workspace() as scratch:
            pairs, entries = SegmentIndex(self.bound).meetings(
                scratch, lines, min(self.crowd_lines, _PAIRING_BATCH_SIZE)
            )
            entries = entries.withColumnRenamed("number", "former")
            ids = entries.select("former").union(
                pairs.select(explode(array("number", "other")))
            )
            renamed = lines.select(
                col("number").alias("former"), "place", "length", "line"
            )
            unordered = scratch.store(
                likely_in(renamed, scratch.store(ids.distinct(), "met"), ["former"]),
                "unordered",
            )
            candidates = unordered.orderBy("place").withColumn(
                "number", monotonically_increasing_id()
            )
            candidates = workspace.store(
                candidates.withColumn("parity", bigram_parity_signature(col("line"))),
                "suspects",
            )
            enriched_entries = entries.join(
                candidates.drop("place", "line"), "former"
            ).drop("former")
            return candidates, *run_concurrently(
                lines.sparkSession,
                lambda: workspace.store(self._in_order(pairs, candidates), "paired"),
                lambda: workspace.store(enriched_entries, "entries"),
            )

    def _in_order(self, index_pairs: DataFrame, candidates: DataFrame) -> DataFrame:
        """Prefilter the index's pairs and return them in the ``_pairs`` schema, plus the ``shared`` segment count."""
        features = candidates.select("former", struct("number", "length", "parity"))
        index_pairs = lookup(
            index_pairs, features.toDF("number", "one"), ["number"], "inner"
        )
        index_pairs = lookup(
            index_pairs, features.toDF("other", "two"), ["other"], "inner"
        )
        max_edits = self.bound.edits(col("one.length"))
        return index_pairs.filter(
            may_be_within_distance(col("one.parity"), col("two.parity"), max_edits)
        ).select(
            greatest("one.number", "two.number").alias("number"),
            least("one.number", "two.number").alias("earlier_number"),
            col("one.length").alias("longer"),
            "shared",
        )

    def _without_crowds(
        self,
        workspace: Workspace,
        candidates: DataFrame,
        entries: DataFrame,
        settled: DataFrame,
    ) -> DataFrame:
        """Reindex hot buckets, where unmatched lines (those not in ``settled``) would produce too many pairs."""
        is_unmatched = isnull("settled")
        is_indexed = col("indexed")
        flagged = entries.join(
            settled.select("number", lit(True).alias("settled")), "number", "left"
        )
        n_pairs = count_if(is_unmatched & is_indexed).cast("double") * count("*")
        n_pairs += count_if(is_unmatched & ~is_indexed).cast("double") * count_if(
            is_indexed
        )
        buckets = flagged.groupBy("key").agg(
            n_pairs.alias("pairs"), count("*").alias("lines")
        )
        hot_buckets = workspace.store(
            buckets.filter(col("pairs") > self.crowd_lines * col("lines")), "crowded"
        )
        if hot_buckets.isEmpty():
            return entries

        # Keys are hashes, so lines that share most of their buckets usually share the minimum key, as in MinHash.
        aggs = F.min("key").alias("family"), F.max(
            when(is_indexed, col("lines"))
        ).alias("rivals")
        members = (
            lookup(entries, hot_buckets, ["key"], "inner").groupBy("number").agg(*aggs)
        )
        skewed = candidates.select("number", "length", "line").join(members, "number")
        skewed = workspace.store(
            skewed.repartition(skewed.sparkSession.sparkContext.defaultParallelism),
            "crowd",
        )
        reindexed, unsegmented = SegmentIndex(self.bound).crowd_entries(
            workspace, skewed, entries
        )
        reindexed = reindexed.join(
            candidates.select("number", "length", "parity"), "number"
        )

        remaining = entries.join(hot_buckets, "key", "left_anti").join(
            unsegmented, "number", "left"
        )
        remaining = remaining.withColumn("indexed", is_indexed & isnull("family")).drop(
            "family"
        )
        return workspace.store(remaining.unionByName(reindexed), "entries")

    def _pairs(
        self, workspace: Workspace, later: DataFrame, entries: DataFrame
    ) -> DataFrame:
        """Return the distinct prefiltered pairs in which a line of ``later`` probes or is probed by an earlier line.

        Near-duplicates share many buckets. To generate each pair only once, lines are sorted by minimum key and split
        into subgroups (``squad``), and each bucket stores its members in a subgroup as a bitmask. The masks from all
        of a line's buckets are ORed together before being expanded into pairs.
        """
        line_cols = ["number", "length", "parity"]
        lines = (
            entries.groupBy(*line_cols)
            .agg(F.min("key").alias("family"))
            .orderBy("family", "number")
        )
        slots = workspace.store(
            lines.select(*line_cols, monotonically_increasing_id().alias("seat")),
            "seats",
        )
        bit_index = col("seat").bitwiseAND((1 << _SUBGROUP_BITS) - 1).cast("int")
        bit = call_function("shiftleft", lit(1).cast("bigint"), bit_index)
        slots = slots.select(
            *line_cols,
            shiftright("seat", _SUBGROUP_BITS).alias("squad"),
            bit.alias("bit"),
        )

        bound_aggs = {"number": F.min, "length": F.max, "first": F.min, "last": F.max}
        masks = entries.join(slots.select("number", "squad", "bit"), "number").groupBy(
            "key", "indexed", "squad"
        )
        masks = masks.agg(
            bit_or("bit").alias("members"),
            *(fn(name).alias(name) for name, fn in bound_aggs.items()),
        )
        merged = (
            self._in_buckets(later, masks)
            .groupBy(*line_cols, "squad")
            .agg(bit_or("members").alias("members"))
        )
        is_member = col("members").bitwiseAND(col("bit")) != 0
        return self._plausible(
            lookup(merged, _add_earlier_prefix(slots), ["squad"], "inner", is_member)
        )

    def _in_buckets(self, later: DataFrame, earlier: DataFrame) -> DataFrame:
        """Join each entry to the entries of ``earlier`` (the smaller side) that it probes or is probed by."""
        join_flags = explode(array_distinct(array(lit(True), ~col("indexed"))))
        max_edits = self.bound.edits(greatest("length", "earlier_length"))
        shift = greatest(
            col("first") - col("earlier_last"), col("earlier_first") - col("last")
        )
        is_near = (col("earlier_number") < col("number")) & (shift <= max_edits)
        return lookup(
            later,
            _add_earlier_prefix(earlier.withColumn("indexed", join_flags)),
            ["key", "indexed"],
            "inner",
            is_near,
        )

    def _plausible(self, pairs: DataFrame) -> DataFrame:
        """Prefilter pairs by order, length and signature, returning both line numbers and the ``longer`` length."""
        max_length = greatest("length", "earlier_length")
        max_edits = self.bound.edits(max_length)
        may_match = (
            (col("earlier_number") < col("number"))
            & (F.abs(col("length") - col("earlier_length")) <= max_edits)
            & may_be_within_distance(col("parity"), col("earlier_parity"), max_edits)
        )
        return pairs.filter(may_match).select(
            "number", "earlier_number", max_length.alias("longer")
        )

    def _earlier_matches(self, workspace: Workspace, lines: DataFrame) -> DataFrame:
        """Return the ``place`` of each near-duplicate line, with the ``earlier_place`` and ``distance`` of one match.

        The first pass compares each line with the candidate that shares the most segments and with the earliest line
        of each large bucket. This resolves clusters of near-duplicates without generating all their pairs. The second
        pass compares only unmatched lines with their remaining candidates, pruned by the triangle inequality.
        """
        candidates, index_pairs, entries = self._meetings(workspace, lines)

        def find_earliest_match(pairs: DataFrame) -> DataFrame:
            grouped = find_matching_pairs(pairs, candidates, self.bound).groupBy(
                "number"
            )
            return grouped.agg(
                F.min(struct("earlier_number", "distance")).alias("match")
            ).select("number", "match.*")

        earliest_fields = [min_by(name, "number").alias(name) for name in _ENTRY_FIELDS]
        earliest = entries.groupBy("key", "indexed").agg(
            *earliest_fields, count("*").alias("lines")
        )
        earliest = workspace.store(
            earliest.filter(col("lines") > _FEW_LINES).drop("lines"), "earliest"
        )
        sort_key = struct(-col("shared"), "earlier_number", "longer")
        best_pairs = index_pairs.groupBy("number").agg(F.min(sort_key).alias("it"))
        initial = self._plausible(self._in_buckets(entries, earliest))
        initial = initial.union(
            best_pairs.select("number", "it.earlier_number", "it.longer")
        )
        initial = workspace.store(initial.distinct(), "pairs")
        matched = workspace.store(find_earliest_match(initial), "settled")

        entries = self._without_crowds(workspace, candidates, entries, matched)
        remaining = self._pairs(
            workspace, entries.join(matched, "number", "left_anti"), entries
        )
        remaining = remaining.union(
            index_pairs.drop("shared").join(matched, "number", "left_anti")
        ).subtract(initial)
        remaining = self._within_reach(workspace, candidates, remaining, matched)
        second_pass_matches = workspace.store(
            find_earliest_match(workspace.store(remaining, "pairs")), "settled"
        )
        return _replace_line_numbers(
            "place", matched.unionByName(second_pass_matches), candidates
        )

    def _within_reach(
        self,
        workspace: Workspace,
        candidates: DataFrame,
        pairs: DataFrame,
        settled: DataFrame,
    ) -> DataFrame:
        """Prune candidate pairs using the triangle inequality.

        Each line in ``settled`` has a known distance (radius) to the line it matched (its pivot). A line paired with
        many lines of the same pivot is compared with that pivot once, up to twice the edit bound. A pair is dropped
        if the distance to the pivot exceeds the radius by more than the bound.
        """
        pivots = settled.toDF("earlier_number", "pivot", "radius")
        pairs = workspace.store(lookup(pairs, pivots, ["earlier_number"]), "candidates")
        by_pivot = pairs.dropna(subset="pivot").groupBy(
            "number", col("pivot").alias("earlier_number")
        )
        by_pivot = by_pivot.agg(
            (2 * F.max("longer").cast("bigint")).alias("longer"),
            count("*").alias("lines"),
        )
        pivot_pairs = workspace.store(
            by_pivot.filter(col("lines") > _FEW_LINES).drop("lines"), "pairs"
        )
        if pivot_pairs.isEmpty():
            return pairs.drop("pivot", "radius")

        distances = pivot_pairs.join(
            find_matching_pairs(pivot_pairs, candidates, self.bound),
            ["number", "earlier_number"],
            "left",
        )
        min_distance = coalesce("distance", self.bound.edits(col("longer")) + 1).alias(
            "apart"
        )
        lower_bounds = distances.select(
            "number", col("earlier_number").alias("pivot"), min_distance
        )
        may_match = coalesce(
            col("apart") - col("radius") <= self.bound.edits(col("longer")), lit(True)
        )
        return (
            lookup(pairs, lower_bounds, ["number", "pivot"])
            .filter(may_match)
            .drop("pivot", "radius", "apart")
        )


def _replace_line_numbers(
    name: str, matches: DataFrame, candidates: DataFrame
) -> DataFrame:
    """Replace both line numbers of each match with the corresponding values of column ``name``."""
    values = candidates.select("number", name)
    earlier_col = f"earlier_{name}"
    matches = lookup(
        matches, values.toDF("earlier_number", earlier_col), ["earlier_number"], "inner"
    )
    return lookup(matches, values, ["number"], "inner").select(
        name, earlier_col, "distance"
    )


def _find_exact_duplicate_lines(texts: DataFrame, lines: DataFrame) -> DataFrame:
    """Return every occurrence of a line after its first, in the same schema as ``_earlier_matches``."""
    repeated = lines.filter(col("copies") > 1).select(
        *_FINGERPRINT_COLUMNS, col("place").alias("earlier_place")
    )
    occurrences = likely_in(
        _explode_lines(texts).drop("line"), repeated, _FINGERPRINT_COLUMNS
    )
    duplicates = lookup(
        occurrences,
        repeated,
        _FINGERPRINT_COLUMNS,
        "inner",
        expr("earlier_place < place"),
    )
    return duplicates.select("place", "earlier_place", lit(0).alias("distance"))


def _add_earlier_prefix(entries: DataFrame) -> DataFrame:
    return entries.withColumnsRenamed(
        {name: f"earlier_{name}" for name in _ENTRY_FIELDS}
    )


def _group_removals_by_document(removals: DataFrame) -> DataFrame:
    removal = struct(
        "place.line_no",
        "distance",
        col("earlier_place.doc.id").alias("earlier_id"),
        col("earlier_place.line_no").alias("earlier_line_no"),
    )
    return removals.groupBy("place.doc").agg(
        sort_array(collect_set(removal)).alias("removed")
    )


def _explode_lines(texts: DataFrame) -> DataFrame:
    lines = texts.select(
        "doc", posexplode(split("text", "\n")).alias("line_no", "line")
    )
    hashes = [
        xxhash64(lit(seed), "line").alias(name)
        for seed, name in enumerate(_FINGERPRINT_COLUMNS)
    ]
    return lines.select(struct("doc", "line_no").alias("place"), "line", *hashes)
