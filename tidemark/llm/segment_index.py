"""Bucket lines to find candidate pairs within an edit distance bound (based on Li, Deng, Wang and Feng 2011).

Take k + 1 segments from a line that allows k edits. Any matching line of equal or shorter length contains one of them
unchanged, near its original position. Segments are indexed by content, line length class and position zone. A line
probes the length classes it can match, using the substrings at positions a segment could have shifted to.

Most candidate pairs are generated directly in ``segment_shards``. Only large buckets are stored as entries.
An *entry* has the bucket ``key``, the line ``number``, whether the line is ``indexed`` in the bucket or only probes it,
and the ``first`` and ``last`` position at which it does either.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    bool_or,
    col,
    concat,
    count,
    encode,
    explode,
    greatest,
    isnull,
    least,
    lit,
    row_number,
    sequence,
    struct,
    when,
    xxhash64,
)

from tidemark.llm import segment_shards
from tidemark.llm.edit_bound import EditBound, length_class
from tidemark.llm.runtime import Workspace, map_batches
from tidemark.operators.frames import union_all
from tidemark.operators.joins import lookup
from tidemark.operators.prefilter import likely_in
from tidemark.session import run_concurrently

# Lines in hot buckets can be reindexed with full-, half- or quarter-width segments.
_HOT_BUCKET_SPLITS = (1, 2, 4)

# Maximum number of length ranges. They are processed sequentially so only some of the keys are on disk at a time.
_PASSES = 4


@dataclass(frozen=True)
class SegmentIndex:
    """Segment index over lines with ``number``, ``length`` and ``line`` (text) columns."""

    bound: EditBound

    def meetings(
        self, workspace: Workspace, lines: DataFrame, partners: int
    ) -> list[DataFrame]:
        """Return candidate pairs and bucket entries. Any two matching lines form a pair or share a bucket.

        Segments with at most ``partners`` probes produce pairs: ``number``, ``other`` and a ``shared`` segment count.
        """
        with Workspace() as scratch:
            candidates = union_all(
                [
                    scratch.store(self._met(lines, partners, *length_range), "met")
                    for length_range in self._ranges(lines)
                ]
            )
            pairs = (
                candidates.filter(col("other").isNotNull())
                .groupBy("number", "other")
                .agg(count("*").alias("shared"))
            )
            unpaired = candidates.filter(isnull("other"))
            return run_concurrently(
                lines.sparkSession,
                lambda: workspace.store(pairs, "paired"),
                lambda: _probe_index(
                    workspace,
                    self._own_keys(unpaired.filter("indexed")),
                    self._reached_keys(unpaired),
                ),
            )

    def crowd_entries(
        self, workspace: Workspace, hot_lines: DataFrame, entries: DataFrame
    ) -> tuple[DataFrame, DataFrame]:
        """Reindex lines in hot buckets, returning the new entries and the lines now indexed only by family.

        For a line indexed in hot buckets, ``rivals`` is the size of the largest one. If no alternative segments would
        produce fewer candidates, as with near-duplicates, the line is indexed once under its ``family`` instead. Lines
        that shared a bucket with it in ``entries`` probe that family, which avoids a duplicate pair per shared segment.
        """
        with Workspace() as scratch:
            candidate_segments = self._promising_pieces(scratch, hot_lines)
            substrings = self._all_substrings(hot_lines, _HOT_BUCKET_SPLITS).withColumn(
                "last", col("start")
            )
            probes = self._reached_keys(substrings).select(
                "key", "number", "start", "last"
            )
            probes = scratch.store(
                likely_in(probes, candidate_segments, ["key"]), "probes"
            )
            index = scratch.store(
                _select_rarest_segments(candidate_segments, probes), "segments"
            )
            unsegmented = hot_lines.filter(col("rivals").isNotNull()).join(
                index, "number", "left_anti"
            )
            unsegmented = workspace.store(
                unsegmented.select("number", "family"), "uncut"
            )

            families = (
                entries.filter("indexed")
                .join(unsegmented, "number")
                .select("key", "family")
                .distinct()
            )
            family_entry_cols = (
                col("family").alias("key"),
                "number",
                lit(0).alias("start"),
                lit(0).alias("last"),
            )
            family_probes = lookup(entries, families, ["key"], "inner").select(
                *family_entry_cols
            )
            probes = lookup(
                probes, index.select("key").distinct(), ["key"], "semi"
            ).union(family_probes)
            return (
                _probe_index(
                    workspace,
                    index.unionByName(
                        unsegmented.select(*family_entry_cols).drop("last")
                    ),
                    probes,
                ),
                unsegmented,
            )

    def _promising_pieces(
        self, workspace: Workspace, hot_lines: DataFrame
    ) -> DataFrame:
        """Return alternative segments for each line, at every width whose estimated probe count is below ``rivals``.

        Any non-overlapping substrings are valid segments, so the choice does not affect which lines match. Each line
        uses those with the fewest collisions, which fall outside shared passages or templates. Each collision counts
        as ``width`` probes. Near-duplicates have too few rare segments, so they are pruned before probing.
        """
        length = col("length")
        width = col("width")
        collisions = col("count") - 1
        widths = explode(
            array_distinct(
                array(
                    *(
                        self.bound.width(length, split_factor)
                        for split_factor in _HOT_BUCKET_SPLITS
                    )
                )
            )
        )
        starts = sequence(lit(0), length - width, width)
        segments = _extract_substrings(
            hot_lines.filter(col("rivals").isNotNull()), widths, starts
        )
        key_counts = (
            self._reached_keys(segments.withColumn("last", col("start")))
            .groupBy("key")
            .count()
        )
        with_counts = lookup(
            self._own_keys(segments, "width", "rivals"),
            key_counts.filter(collisions > 0),
            ["key"],
        )
        window_spec = Window.partitionBy("number", "width")
        ranked = with_counts.fillna({"count": 1}).withColumn(
            "rank", row_number().over(window_spec.orderBy(collisions, "start"))
        )
        rarest = ranked.filter(col("rank") <= self.bound.edits(length) + 1)
        candidate_segments = rarest.withColumn(
            "probes", F.sum(collisions * width).over(window_spec)
        ).filter("probes < rivals")
        return workspace.store(
            candidate_segments.select("key", "number", "start", "width", "rivals"),
            "pieces",
        )

    def _all_substrings(
        self, lines: DataFrame, split_factors: tuple[int, ...]
    ) -> DataFrame:
        """Extract each line's substrings at every segment width that a matching line could use."""
        length_bounds = col("length"), self.bound.reach(col("length"))
        widths = [
            sequence(
                *(self.bound.width(length, split_factor) for length in length_bounds)
            )
            for split_factor in split_factors
        ]
        last_start = col("length") - col("width")
        starts = when(last_start >= 0, sequence(lit(0), last_start))
        return _extract_substrings(
            lines, explode(array_distinct(concat(*widths))), starts
        )

    def _ranges(self, lines: DataFrame) -> Iterator[tuple[int, int, int]]:
        """Yield (min length, max length, total characters) per pass. Collects one row per length class (under 200)."""
        length = col("length")
        class_stats = sorted(
            lines.groupBy(length_class(length))
            .agg(F.max(length), F.sum(length))
            .collect()
        )
        chars_per_pass = sum(class_chars for *_, class_chars in class_stats) / _PASSES
        min_length = 0
        max_length = 0
        total_chars = 0
        for _, class_max_length, class_chars in class_stats:
            if total_chars > max(chars_per_pass, segment_shards.SHARD_CHARS):
                yield min_length, max_length, total_chars
                min_length, total_chars = max_length + 1, 0
            max_length = class_max_length
            total_chars = total_chars + class_chars
        yield min_length, max_length, total_chars

    def _met(
        self,
        lines: DataFrame,
        partners: int,
        min_length: int,
        max_length: int,
        total_chars: int,
    ) -> DataFrame:
        """Index the lines in a length range and probe with every line that could match, at each applicable width."""
        bound, length = self.bound, col("length")
        low = greatest(length, lit(min_length))
        high = least(bound.reach(length), lit(max_length))
        min_probe_length = min(
            min_length - bound.max_edits, min_length * (100 - bound.percent) // 100
        )
        probe_lines = lines.filter(
            length.between(min_probe_length, max_length)
            & (low <= high)
            & (bound.edits(high) > 0)
        )
        probe_lines = probe_lines.withColumn(
            "width", explode(sequence(bound.width(low), bound.width(high)))
        )
        is_indexed = (
            (length >= min_length)
            & (bound.edits(length) > 0)
            & (col("width") == bound.width(length))
        )
        segments = (
            when(is_indexed, bound.edits(length) + 1).otherwise(0).alias("segments")
        )
        shard_input = probe_lines.select(
            "number",
            "length",
            "line",
            "width",
            segments,
            bound.edits(high).alias("most_edits"),
        )

        shards = segment_shards.ShardedIndex(
            bound, math.ceil(total_chars / segment_shards.SHARD_CHARS) or 1, partners
        )
        sharded_keys = map_batches(
            shard_input, shards.deal, segment_shards.SHARDED_KEYS_SCHEMA
        ).repartition(2 * shards.count, "receiver")
        return sharded_keys.groupBy("receiver").applyInArrow(
            lambda rows: shards.meet(rows), segment_shards.CANDIDATES_SCHEMA
        )

    def _own_keys(self, segments: DataFrame, *kept: str) -> DataFrame:
        line_class = length_class(col("length"))
        key = xxhash64("content", line_class, self.bound.zone(col("start"), line_class))
        return segments.select("number", "length", "start", key.alias("key"), *kept)

    def _reached_keys(self, probes: DataFrame) -> DataFrame:
        """Explode each probe into one bucket key per length class and position zone that it can match."""
        start = col("start")
        max_match_length = self.bound.reach(col("length"))
        target_class = col("class")
        classes = sequence(length_class(col("length")), length_class(max_match_length))
        position_bounds = start - self.bound.edits(max_match_length), col(
            "last"
        ) + self.bound.edits(max_match_length)
        zones = sequence(
            *(self.bound.zone(position, target_class) for position in position_bounds)
        )
        exploded = probes.withColumn("class", explode(classes))
        return exploded.withColumn("zone", explode(zones)).withColumn(
            "key", xxhash64("content", "class", "zone")
        )


def _select_rarest_segments(
    candidate_segments: DataFrame, probes: DataFrame
) -> DataFrame:
    """Select each line's segments at the width with the fewest matching probes, if that count is below ``rivals``."""
    with_counts = lookup(
        candidate_segments, probes.groupBy("key").count(), ["key"], "inner"
    ).repartition("number")
    probe_count = F.sum(col("count") - 1).over(Window.partitionBy("number", "width"))
    with_costs = with_counts.withColumn(
        "cost", struct(probe_count.alias("probes"), -col("width"))
    )
    with_costs = with_costs.withColumn(
        "least", F.min("cost").over(Window.partitionBy("number"))
    )
    return with_costs.filter("cost = least AND cost.probes < rivals").select(
        "key", "number", "start"
    )


def _probe_index(
    workspace: Workspace, index: DataFrame, probes: DataFrame
) -> DataFrame:
    """Return entries of buckets with an indexed segment and another line. Indexed lines also probe their own buckets."""
    segments = index.select(
        "key", "number", "start", col("start").alias("last"), lit(True).alias("indexed")
    )
    combined = segments.union(
        probes.select("key", "number", "start", "last", lit(False))
    )
    entry_aggs = (
        bool_or("indexed").alias("indexed"),
        F.min("start").alias("first"),
        F.max("last").alias("last"),
    )
    with Workspace() as scratch:
        entries = scratch.store(
            combined.groupBy("key", "number").agg(*entry_aggs), "entries"
        )
        buckets = entries.groupBy("key").agg(
            ((count("*") > 1) & bool_or("indexed")).alias("shared")
        )
        shared_keys = scratch.store(buckets.filter("shared").select("key"), "shared")
        return workspace.store(entries.join(shared_keys, "key", "left_semi"), "entries")


def _extract_substrings(lines: DataFrame, width: Column, starts: Column) -> DataFrame:
    # Slicing a UTF-8 string scans its characters. Fixed-width UTF-32 can be sliced directly by byte offset.
    encoded = lines.withColumn("wide", encode("line", "UTF-32")).withColumn(
        "width", width
    )
    content_hash = xxhash64(col("wide").substr(4 * col("start") + 1, 4 * col("width")))
    return (
        encoded.withColumn("start", explode(starts))
        .withColumn("content", content_hash)
        .drop("wide", "line")
    )
