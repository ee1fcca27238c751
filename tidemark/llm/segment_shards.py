"""Sharded probing of the segment index: the map and reduce steps around Spark's shuffle of keys by shard.

Each row holds the keys of one block of lines for one shard, as compressed columns. The number of shards grows with
the corpus, so each shard stays small and nothing is broadcast.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tidemark.llm.arrays import (
    lengths_to_offsets,
    parent_indices,
    pack,
    concat_ranges,
    run_lengths,
    run_starts,
    slice_by_size,
    segment_sums,
    unpack,
)
from tidemark.llm.edit_bound import EditBound
from tidemark.llm.runtime import Batches
from tidemark.llm.segment_keys import contexts_may_match, compute_line_keys

SHARD_CHARS = 1 << 23

SHARDED_KEYS_SCHEMA = (
    "receiver bigint, shard bigint, content binary, context binary, "
    "number binary, length binary, keys binary, spot binary"
)
CANDIDATES_SCHEMA = "number bigint, other bigint, length int, start int, last int, content bigint, indexed boolean"

# Characters hashed per chunk, sized to keep the working set in the CPU cache.
_HASHED_CHARS = 1 << 15

# Limits on the copies of one key sent to its shard across all blocks, and on the candidates materialised at a time.
_COPIES = 1 << 16
_CANDIDATES = 1 << 16

# A segment with more probes than this is treated as hot regardless of their contexts, which bounds its filtering cost.
_PROBE_FILTER_SIZE = 1 << 12

# A shard is sorted by content hash, then by zone (the key's bucketed position in its line), then by line length.
_ZONES = 16

# A key's ``spot`` packs its start offset with these two flags in the low bits.
_INDEXED, _COMMON = 1, 2


class _IndexEntries(NamedTuple):
    content: np.ndarray
    number: np.ndarray
    length: np.ndarray
    spot: np.ndarray
    context: np.ndarray

    def take(self, selection: np.ndarray) -> _IndexEntries:
        indices = np.flatnonzero(selection) if selection.dtype == bool else selection
        return _IndexEntries(*(column.take(indices) for column in self))

    @property
    def start(self) -> np.ndarray:
        return self.spot >> 2


@dataclass(frozen=True)
class ShardedIndex:
    """An index with ``count`` shards that pairs a segment with its probes if it has at most ``partners`` of them."""

    bound: EditBound
    count: int
    partners: int

    def deal(self, blocks: Batches) -> Batches:
        """Partition each block's keys by shard, yielding ``SHARDED_KEYS_SCHEMA`` rows.

        Input lines come with ``number``, ``length``, ``width``, ``segments`` and ``most_edits`` columns. Copies of a
        key that is common within a block go to a receiver specific to that block. The key's shard gets one flagged
        copy, so even a passage that occurs in most lines causes no task skew.
        """
        max_copies = max(_COPIES // self.count, 1)
        for block in blocks:
            if block.num_rows == 0:
                continue
            rows = []
            block_receiver = ~block["number"][0].as_py()
            for shard, entries in self._entries(block):
                sorted_hashes = np.sort(entries.content)
                if len(
                    common_hashes := np.unique(
                        sorted_hashes[max_copies:][
                            sorted_hashes[max_copies:] == sorted_hashes[:-max_copies]
                        ]
                    )
                ):
                    keep_mask = (
                        common_hashes.take(
                            np.searchsorted(common_hashes, entries.content), mode="clip"
                        )
                        != entries.content
                    )
                    common_idx = np.flatnonzero(~keep_mask)
                    entries.spot[common_idx] |= _COMMON
                    rows.append(_row(block_receiver, shard, entries.take(common_idx)))
                    keep_mask[
                        common_idx[
                            np.unique(entries.content[common_idx], return_index=True)[1]
                        ]
                    ] = True
                    entries = entries.take(keep_mask)
                rows.append(_row(shard, shard, entries))
            if rows:
                yield pa.RecordBatch.from_pylist(rows)

    def meet(self, rows: pa.Table) -> pa.Table:
        """Return one receiver's candidates as ``CANDIDATES_SCHEMA`` rows.

        A pair holds a line's ``number`` and an ``other`` line that probes one of its segments. A hot segment has too
        many probes to pair, so it and its probes are emitted as unpaired rows with the remaining columns set. A line's
        repeated probes with the same content hash are merged into one row that spans ``start`` to ``last``.
        """
        entries, common_entries = _split_indexed_and_common(
            _unpack_matchable_entries(rows)
        )
        segments, first, size, zone_counts = self._probe(entries)
        exceeds_probe_limit = segment_sums(size, zone_counts) > _PROBE_FILTER_SIZE
        skip_filter = np.repeat(exceeds_probe_limit, zone_counts)
        edge_counts = [
            np.bincount(edges[skip_filter], minlength=len(entries.spot) + 1)
            for edges in (first, first + size)
        ]
        is_unpaired = np.cumsum(edge_counts[0] - edge_counts[1])[:-1] > 0
        spot = entries.spot & ~_INDEXED
        spot[segments[exceeds_probe_limit]] |= _INDEXED

        pairs = []
        for segment_idx, probe_idx in self._sift(
            entries, segments, first, np.where(skip_filter, 0, size), zone_counts
        ):
            match_counts = run_lengths(run_starts(segment_idx))
            is_hot = np.repeat(match_counts > self.partners, match_counts)
            spot[segment_idx[is_hot]] |= _INDEXED
            is_unpaired[probe_idx[is_hot]] = True
            pairs.append(_pairs(entries, segment_idx[~is_hot], probe_idx[~is_hot]))
        unpaired = [
            _build_unpaired_rows(common_entries),
            _build_unpaired_rows(entries._replace(spot=spot).take(is_unpaired)),
        ]
        return pa.concat_tables(
            [*unpaired, *pairs], promote_options="default"
        ).combine_chunks()

    def _entries(self, block: pa.RecordBatch) -> Iterator[tuple[int, _IndexEntries]]:
        """Yield each shard id with its entries, grouped by line. ``content`` holds the next 32 bits of the hash."""
        widths = block["width"].to_numpy()
        shard_bits = self.count.bit_length()
        shards = []
        records = []
        for width in np.unique(widths).tolist():
            row_idx = np.flatnonzero(widths == width).astype(np.uint32)
            lines = block["line"].take(row_idx)
            length, segments, max_edits = (
                block[name].to_numpy()[row_idx]
                for name in ("length", "segments", "most_edits")
            )
            for chunk in slice_by_size(length, _HASHED_CHARS):
                keys = compute_line_keys(
                    lines[chunk], width, segments[chunk], max_edits[chunk]
                )
                content = (keys.content >> shard_bits) * self.count >> (32 - shard_bits)
                spot = keys.start.astype(np.uint32) << 2 | keys.indexed
                fields = (
                    content.astype(np.uint32),
                    row_idx[chunk].take(keys.line),
                    spot,
                    keys.context,
                )
                shards.append((content >> 32).astype(np.min_scalar_type(self.count)))
                records.append(np.stack(fields, axis=1))

        # A key's fields are contiguous, so fetching it costs only one cache miss.
        shards = np.concatenate(shards)
        records = np.concatenate(records)
        order = np.argsort(shards, kind="stable")
        starts = np.flatnonzero(run_starts(shards.take(order))).tolist()
        number, length = (block[name].to_numpy() for name in ("number", "length"))
        for start, stop in zip(starts, [*starts[1:], None]):
            content, line_idx, spot, context = records.take(
                order[start:stop], axis=0
            ).T.copy()
            line_idx = line_idx.astype(np.int64)
            yield int(shards[order[start]]), _IndexEntries(
                content, number.take(line_idx), length.take(line_idx), spot, context
            )

    def _probe(
        self, entries: _IndexEntries
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Return segment indices, the start and size of each candidate probe range, and the range count per segment.

        The probing line is no longer than the indexed line, and both the line lengths and the key starts differ by at
        most the edit bound.
        """
        segments = np.flatnonzero(entries.spot & _INDEXED)
        length = entries.length[segments]
        start = entries.start[segments]
        max_edits = self.bound.edits_of(length)
        first_zone = np.maximum(start - max_edits, 0) * _ZONES // length
        zone_counts = (
            np.minimum((start + max_edits) * _ZONES // (length - max_edits), _ZONES - 1)
            - first_zone
            + 1
        )

        sort_keys = _compute_sort_keys(entries)
        buckets = (
            concat_ranges(
                (sort_keys[segments] >> 32) // _ZONES * _ZONES + first_zone, zone_counts
            )
            << 32
        )
        first = np.searchsorted(
            sort_keys, buckets + np.repeat(length - max_edits, zone_counts)
        )
        return (
            segments,
            first,
            np.searchsorted(
                sort_keys, buckets + np.repeat(length, zone_counts), "right"
            )
            - first,
            zone_counts,
        )

    def _sift(
        self,
        entries: _IndexEntries,
        segments: np.ndarray,
        first: np.ndarray,
        size: np.ndarray,
        zone_counts: np.ndarray,
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield filtered (segment, probe) index pairs, including self-matches, in chunks that never split a segment.

        The contexts must be compatible, and the total edits before and after the segment must be within the bound.
        """
        start = entries.start
        max_edits = self.bound.edits_of(entries.length)
        offsets = lengths_to_offsets(zone_counts)
        suffix_length = entries.length - start
        probe_counts = segment_sums(size, zone_counts)
        for chunk in slice_by_size(probe_counts, _CANDIDATES):
            ranges = slice(offsets[chunk.start], offsets[chunk.stop])
            probe_idx = concat_ranges(first[ranges], size[ranges])
            context = np.repeat(entries.context[segments[chunk]], probe_counts[chunk])
            matches = np.flatnonzero(
                contexts_may_match(context, entries.context.take(probe_idx))
            )
            match_counts = np.diff(
                np.searchsorted(matches, lengths_to_offsets(probe_counts[chunk]))
            )
            segment_idx = np.repeat(segments[chunk], match_counts)
            probe_idx = probe_idx.take(matches)
            within_bound = (
                np.abs(start[segment_idx] - start[probe_idx])
                + np.abs(suffix_length[segment_idx] - suffix_length[probe_idx])
                <= max_edits[segment_idx]
            )
            yield segment_idx[within_bound], probe_idx[within_bound]


def _pairs(
    entries: _IndexEntries, segment_idx: np.ndarray, probe_idx: np.ndarray
) -> pa.Table:
    number = entries.number[segment_idx]
    other = entries.number[probe_idx]
    is_canonical = (other < number) | (
        entries.length[probe_idx] < entries.length[segment_idx]
    )
    return pa.table({"number": number[is_canonical], "other": other[is_canonical]})


def _row(receiver: int, shard: int, entries: _IndexEntries) -> dict:
    """Serialise entries into one row. Line numbers and lengths are run-length encoded, with the counts in ``keys``."""
    is_line_start = run_starts(entries.number)
    line_starts = np.flatnonzero(is_line_start)
    return {
        "receiver": receiver,
        "shard": shard,
        "content": entries.content.astype("<u4", copy=False).tobytes(),
        "context": entries.context.astype("<u4", copy=False).tobytes(),
        "number": _pack_xor_deltas(entries.number.take(line_starts)),
        "length": _pack_xor_deltas(entries.length.take(line_starts)),
        "keys": pack(run_lengths(is_line_start)),
        "spot": pack(entries.spot),
    }


def _pack_xor_deltas(values: np.ndarray) -> bytes:
    """Pack the XOR of each value with the previous one."""
    return pack(values ^ np.append(0, values[:-1]))


def _unpack_xor_deltas(packed: bytes) -> np.ndarray:
    return np.bitwise_xor.accumulate(unpack(packed))


def _unpack_matchable_entries(rows: pa.Table) -> _IndexEntries:
    """Decode the entries that can match another entry, sorted by content hash."""

    def decode_column(
        name: str, decode: Callable[[pa.Buffer], np.ndarray]
    ) -> np.ndarray:
        return np.concatenate([decode(value.as_buffer()) for value in rows[name]])

    spot = decode_column("spot", lambda packed: unpack(packed).astype(np.uint32))
    content, context = (
        decode_column(name, partial(np.frombuffer, dtype="<u4"))
        for name in ("content", "context")
    )
    matchable_idx = _find_matchable_keys(content, spot)
    key_counts = decode_column("keys", unpack)
    line_idx = np.repeat(np.arange(len(key_counts), dtype=np.int32), key_counts).take(
        matchable_idx
    )
    number, length = (
        decode_column(name, _unpack_xor_deltas).take(line_idx)
        for name in ("number", "length")
    )
    row_sizes = pc.binary_length(rows["content"]).to_numpy() // content.itemsize
    shard = (
        np.repeat(rows["shard"].to_numpy().astype(np.int32), row_sizes)
        .take(matchable_idx)
        .astype(np.int64)
    )
    content = shard << 32 | content.take(matchable_idx)
    entries = _IndexEntries(
        content,
        number,
        length,
        spot.take(matchable_idx).astype(np.int64),
        context.take(matchable_idx),
    )

    # Only a block-specific receiver gets keys from multiple shards.
    return entries if (shard == shard[:1]).all() else entries.take(np.argsort(content))


def _find_matchable_keys(content: np.ndarray, spot: np.ndarray) -> np.ndarray:
    """Return the indices of keys whose hash is flagged as common, or is both indexed and repeated, sorted by hash."""
    sort_keys = np.arange(0, 4 * len(content), 4, dtype="<u8")
    halves = sort_keys.view("<u4").reshape(-1, 2)
    halves[:, 0] |= spot.astype(np.uint8) & (_INDEXED | _COMMON)
    halves[:, 1] = content
    sort_keys.sort()

    is_run_start = run_starts(halves[:, 1])
    is_singleton = is_run_start & np.append(is_run_start[1:], True)
    sort_keys = sort_keys.take(
        np.flatnonzero(~is_singleton | (sort_keys.astype(np.uint8) & _COMMON > 0))
    )
    is_run_start = run_starts(sort_keys >> 32)
    flags = np.bitwise_or.reduceat(
        sort_keys.astype(np.uint8), np.flatnonzero(is_run_start)
    ) & (_INDEXED | _COMMON)
    return (
        sort_keys[np.repeat(flags > 0, run_lengths(is_run_start))].astype(np.uint32)
        >> 2
    ).astype(np.int64)


def _split_indexed_and_common(
    entries: _IndexEntries,
) -> tuple[_IndexEntries, _IndexEntries]:
    """Return the entries of indexed, non-common hashes in sort key order, and separately those of common hashes."""
    is_run_start = run_starts(entries.content)
    flags = np.repeat(
        np.bitwise_or.reduceat(entries.spot, np.flatnonzero(is_run_start)),
        run_lengths(is_run_start),
    )
    indexed = entries.take(flags & (_INDEXED | _COMMON) == _INDEXED)
    return indexed.take(np.argsort(_compute_sort_keys(indexed))), entries.take(
        flags & _COMMON > 0
    )


def _compute_sort_keys(entries: _IndexEntries) -> np.ndarray:
    """Pack content rank, zone and line length into one integer. Entries must already be sorted by content hash."""
    buckets = (
        np.cumsum(run_starts(entries.content)) * _ZONES
        + entries.start * _ZONES // entries.length
    )
    return buckets << 32 | entries.length


def _build_unpaired_rows(entries: _IndexEntries) -> pa.Table:
    segment_start = np.where(entries.spot & _INDEXED, entries.start, -1)
    group_keys = {
        "number": entries.number,
        "length": entries.length,
        "content": entries.content,
        "own_start": segment_start,
    }
    grouped = pa.table({**group_keys, "start": entries.start}).group_by(
        list(group_keys), use_threads=False
    )
    merged = grouped.aggregate([("start", "min"), ("start", "max")])
    return pa.table(
        {
            "number": merged["number"],
            "other": pa.nulls(len(merged), pa.int64()),
            "length": merged["length"].cast(pa.int32()),
            "start": merged["start_min"].cast(pa.int32()),
            "last": merged["start_max"].cast(pa.int32()),
            "content": merged["content"],
            "indexed": merged["own_start"].to_numpy() >= 0,
        }
    )
