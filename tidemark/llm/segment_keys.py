"""Hash keys for the indexed segments and probe substrings of a batch of lines.

A line has a probe substring at nearly every position. To shuffle far fewer keys, each substring is represented by
sixteen of its characters. The choice depends only on its content, and adjacent substrings usually select the same
characters (the mod-minimiser of Groot Koerkamp and Pibiri 2024). Equal substrings get equal keys, so no match is lost.

Unrelated lines share phrases more often as the corpus grows, so each key also has a signature of the preceding text.
Lines are treated as circular. With more segments than edits, some segment is unchanged and, for every n, the n segments
before it contain at most n edits (the pigeonring principle of Qin and Xiao 2018). Only that segment has to be found.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa

from tidemark.llm.arrays import (
    GOLDEN_RATIO_64,
    code_points,
    lengths_to_offsets,
    concat_ranges,
    run_starts,
    mix_bits,
)

_KEY_CHARS = 16

# Anchor length, which must be a power of two. A substring's smallest anchor hash determines where its key starts.
_ANCHOR_CHARS = 4

# Length of a key's context, in segments.
_CONTEXT_SEGMENTS = 2

_HIGH_32_MASK = np.uint64(0xFFFFFFFF << 32)
_HIGH_FACTOR, _LOW_FACTOR = map(np.uint32, divmod(GOLDEN_RATIO_64, 1 << 32))


class LineKeys(NamedTuple):
    """Parallel arrays of each key's line index, start offset, content hash, segment flag and context signature."""

    line: np.ndarray
    start: np.ndarray
    content: np.ndarray
    indexed: np.ndarray
    context: np.ndarray


def compute_line_keys(
    lines: pa.Array, width: int, segment_counts: np.ndarray, max_edits: np.ndarray
) -> LineKeys:
    """Compute keys for each line's first ``segment_counts`` segments of the given width and for its probe substrings.

    Probes cover the positions to which another line's segments can shift. In a match within ``max_edits``, some
    segment i is unchanged and has at most i edits before it, so it shifts by at most i.
    """
    characters, lengths = code_points(lines)
    offsets = lengths_to_offsets(lengths)
    anchor_hashes = _hash_anchors(characters)

    # Once the probe ranges of adjacent segments touch, clip each range to the segment width.
    range_counts = np.minimum(max_edits, lengths) + 1
    segment_idx = concat_ranges(np.zeros_like(range_counts), range_counts)
    line_starts = np.repeat(offsets[:-1], range_counts)
    segment_starts = line_starts + segment_idx * width
    low = segment_starts - np.minimum(segment_idx, width // 2)
    max_shift = np.where(
        segment_idx == np.repeat(range_counts - 1, range_counts),
        segment_idx,
        np.minimum(segment_idx, (width - 1) // 2),
    )
    high = np.minimum(
        segment_starts + max_shift, np.repeat(offsets[1:], range_counts) - width
    )
    probe_mask = _build_range_mask(low, high + 1)
    indexed_starts = segment_starts[
        segment_idx < np.repeat(segment_counts, range_counts)
    ]

    if width > _KEY_CHARS and len(probe_mask):
        key_starts = _find_key_starts(anchor_hashes, width)
        probe_starts = key_starts[: len(probe_mask)][probe_mask]
        indexed_starts = key_starts.take(indexed_starts)
        probe_starts = probe_starts.take(
            np.flatnonzero(run_starts(probe_starts))
        ).astype(np.int64)
    else:
        probe_starts = np.flatnonzero(probe_mask)

    is_indexed = np.zeros(len(characters), bool)
    is_indexed[indexed_starts] = True
    key_counts = np.diff(np.searchsorted(probe_starts, offsets))
    line_idx = np.repeat(np.arange(len(lengths)), key_counts)
    starts = probe_starts - np.repeat(offsets[:-1], key_counts)
    ngrams, ngram_size = (
        (anchor_hashes, _ANCHOR_CHARS) if width >= _ANCHOR_CHARS else (characters, 1)
    )
    content = _hash_substrings(
        ngrams, ngram_size, probe_starts, min(width, _KEY_CHARS)
    ) + np.uint64(width)
    context = _compute_context_signatures(
        _hash_bigrams(characters, offsets),
        offsets,
        line_idx,
        starts,
        _CONTEXT_SEGMENTS * width,
    )
    return LineKeys(
        line_idx, starts, mix_bits(content), is_indexed.take(probe_starts), context
    )


def contexts_may_match(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return False only where contexts differ by more than one edit per segment. An edit flips at most four bits."""
    return np.bitwise_count(left ^ right) <= 4 * _CONTEXT_SEGMENTS


def _hash_bigrams(characters: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return a 32-bit hash of each character bigram, wrapping around at the end of each line."""
    hashes = characters * _LOW_FACTOR
    nonempty_lines = np.flatnonzero(offsets[1:] > offsets[:-1])
    last_positions = offsets[nonempty_lines + 1] - 1
    wraparound_hashes = hashes[last_positions] + characters[offsets[nonempty_lines]]
    hashes[:-1] += characters[1:]
    hashes[last_positions] = wraparound_hashes
    hashes ^= hashes >> np.uint32(15)
    hashes *= _HIGH_FACTOR
    return hashes


def _build_range_mask(starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
    """Build a boolean mask from sorted, non-overlapping ranges. The mask ends with the last non-empty range."""
    is_nonempty = starts < stops
    edges = np.zeros(2 * np.count_nonzero(is_nonempty) + 1, np.int64)
    edges[1::2], edges[2::2] = starts[is_nonempty], stops[is_nonempty]
    return np.repeat(np.arange(len(edges) - 1) & 1 > 0, edges[1:] - edges[:-1])


def _hash_anchors(characters: np.ndarray) -> np.ndarray:
    """Compute a polynomial hash of the anchor at each position by repeatedly doubling the window."""
    hashes = characters * np.uint64(GOLDEN_RATIO_64)
    window = 1
    while window < _ANCHOR_CHARS:
        doubled = hashes[window:] * np.uint64(pow(GOLDEN_RATIO_64, window, 1 << 64))
        doubled += hashes[:-window]
        hashes, window = doubled, 2 * window
    return hashes


def _find_key_starts(anchor_hashes: np.ndarray, width: int) -> np.ndarray:
    """Return the key start for the substring at each position. Positions are packed into the hashes' low bits."""
    positions = np.arange(len(anchor_hashes), dtype=np.uint32)
    min_hashes = anchor_hashes & _HIGH_32_MASK
    min_hashes |= positions
    window = 1
    target_window = width - _ANCHOR_CHARS + 1
    while window < target_window:
        step = min(window, target_window - window)
        min_hashes = np.minimum(min_hashes[:-step], min_hashes[step:])
        window = window + step
    positions = positions[: len(min_hashes)]
    n_choices = width - _KEY_CHARS + 1
    anchor_offsets = min_hashes.astype(np.uint8) - positions.astype(np.uint8)
    return positions + (anchor_offsets - anchor_offsets // n_choices * n_choices)


def _hash_substrings(
    ngrams: np.ndarray, ngram_size: int, starts: np.ndarray, size: int
) -> np.ndarray:
    """Hash the ``size`` characters at each start by combining the hashes of the ``ngrams`` that cover them."""
    hashes = np.zeros(len(starts), np.uint64)
    for offset in (*range(0, size - ngram_size, ngram_size), size - ngram_size):
        hashes *= np.uint64(GOLDEN_RATIO_64)
        hashes += ngrams[offset:].take(starts)
    return hashes * np.uint64(GOLDEN_RATIO_64)


def _compute_context_signatures(
    bigram_hashes: np.ndarray,
    offsets: np.ndarray,
    line_idx: np.ndarray,
    starts: np.ndarray,
    size: int,
) -> np.ndarray:
    """Return a 32-bit signature per start. Each of the ``size`` preceding bigrams in its circular line flips a bit."""
    prefix_xor = np.zeros(len(bigram_hashes) + 1, np.uint32)
    np.bitwise_xor.accumulate(
        np.uint32(1) << (bigram_hashes >> np.uint32(27)), out=prefix_xor[1:]
    )

    positions = offsets.take(line_idx) + starts
    wrapped = np.flatnonzero(starts < size)
    line_starts = offsets[line_idx[wrapped]]
    line_ends = offsets[line_idx[wrapped] + 1]
    wraps, remainder = np.divmod(starts[wrapped] - size, line_ends - line_starts)
    start_xor = prefix_xor.take(positions - size, mode="clip")
    start_xor[wrapped] = prefix_xor[line_starts + remainder] ^ np.where(
        wraps & 1, prefix_xor[line_starts] ^ prefix_xor[line_ends], 0
    )
    return prefix_xor.take(positions) ^ start_xor
