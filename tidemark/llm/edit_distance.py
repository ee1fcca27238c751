"""Vectorized bounded edit distance. An edit inserts, deletes or substitutes one code point.

Uses a banded bit-parallel algorithm (Hyyrö 2003), with one bit for each matrix diagonal reachable within the bound.
In each column, the vertical delta vectors ``vp`` and ``vn`` mark cells one greater or one less than the cell above.
"""

from __future__ import annotations

from typing import NamedTuple, TypeVar

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import bit_count, lit

from tidemark.llm.arrays import (
    GOLDEN_RATIO_64,
    SLICE_BYTES,
    code_points,
    to_list_array,
    lengths_to_offsets,
    slice_by_size,
    mix_bits,
    slice_texts,
)
from tidemark.llm.runtime import make_text_udf

# Largest edit bound whose band fits in one machine word.
_MAX_SINGLE_WORD_EDITS = 63

# Number of columns to process before dropping pairs that are finished or exceed their bound.
_STRIDE = 32

# Pairs that differ across more columns than this are too rare to benefit from vectorizing over word arrays.
_JOINT_COLUMNS = 2048

# Initial edit bound for a multi-word band.
_INITIAL_WIDE_EDITS = 255

# Must be a power of two.
_PARITY_WORDS = 2

# Bytes of text hashed per chunk, sized to keep the working set in the CPU cache.
_HASHED_BYTES = 1 << 15

# Reads of at least this many characters are faster as whole-row copies. Padding keeps most rows within array bounds.
_COPIED_CHARS = 1 << 13
_MARGIN = 1 << 10

_Bits = TypeVar("_Bits", int, np.ndarray)


def bigram_parity_signature(text: Column) -> Column:
    """Compute a signature of a few 64-bit words, in which each character bigram toggles one bit."""
    return make_text_udf(
        SparkSession.active(), _compute_parity_signatures, "array<bigint>"
    )(text)


def may_be_within_distance(
    left_sig: Column, right_sig: Column, bound: Column | int
) -> Column:
    """Prefilter on parity signatures with no false negatives: an edit removes and adds at most two bigrams each."""
    return sum(
        bit_count(left_sig[i].bitwiseXOR(right_sig[i])) for i in range(_PARITY_WORDS)
    ) <= 4 * lit(bound)


def bounded_edit_distance(left: Column, right: Column, bound: Column | int) -> Column:
    """Return the Levenshtein distance, or null if it exceeds ``bound`` (which has no limit) or either text is null.

    The common prefix and suffix are stripped first. A multi-word band doubles until it covers the distance or reaches
    the bound, so the cost is the remaining length times the number of machine words the distance requires.
    """
    return make_text_udf(SparkSession.active(), _compute_distances_arrow, "int")(
        left, right, lit(bound)
    )


def pair_edit_distances(
    texts: pa.Array, left: np.ndarray, right: np.ndarray, bound: np.ndarray
) -> np.ndarray:
    """In-task ``bounded_edit_distance`` for index pairs into ``texts``. Results above the bound are not set to null."""
    decoded = _TextSlices.of(texts)
    distance = np.empty(len(bound), np.int64)
    order = np.argsort(bound)
    for chunk in slice_by_size(decoded.length[left[order]], SLICE_BYTES):
        pairs = order[chunk]
        distance[pairs] = _compute_bounded_distances(
            decoded.take(left[pairs]), decoded.take(right[pairs]), bound[pairs]
        )
    return distance


class _TextSlices(NamedTuple):
    """Texts stored as slices of a shared code point array."""

    characters: np.ndarray
    start: np.ndarray
    length: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> _TextSlices:
        characters, lengths = code_points(texts)
        min_dtype = np.min_scalar_type(characters.max(initial=0))
        return cls(
            np.pad(characters.astype(min_dtype), _MARGIN),
            lengths_to_offsets(lengths)[:-1] + _MARGIN,
            lengths,
        )

    def take(self, texts: np.ndarray) -> _TextSlices:
        return _TextSlices(self.characters, self.start[texts], self.length[texts])

    def read(
        self, texts: np.ndarray, offset: np.ndarray | int, count: int
    ) -> np.ndarray:
        """Read a row of ``count`` characters at ``offset`` per selected text. Values outside a text are undefined."""
        starts = self.start[texts] + offset
        max_start = len(self.characters) - count
        if (
            len(starts) * count < _COPIED_CHARS
            or starts.min() < 0
            or starts.max() > max_start
        ):
            return self.characters.take(starts[:, None] + np.arange(count), mode="clip")
        return sliding_window_view(self.characters, count)[starts]


def _compute_parity_signatures(texts: pa.Array) -> pa.Array:
    parities = np.zeros((len(texts), _PARITY_WORDS), np.uint64)
    for chunk in slice_texts(texts, _HASHED_BYTES):
        characters, lengths = code_points(texts[chunk])
        offsets = lengths_to_offsets(lengths)
        nonempty = np.flatnonzero(lengths)
        hashes = characters * np.uint64(GOLDEN_RATIO_64)
        hashes[:-1] += characters[1:]
        hashes = mix_bits(hashes)
        bits = np.uint64(1) << (hashes >> np.uint64(58))
        words = (hashes >> np.uint64(50)) & (_PARITY_WORDS - 1)
        bits[offsets[nonempty + 1] - 1] = 0
        for word in range(_PARITY_WORDS):
            parities[chunk][nonempty, word] = np.bitwise_xor.reduceat(
                bits * (words == word), offsets[nonempty]
            )
    return to_list_array(
        parities.ravel().view(np.int64), np.full(len(texts), _PARITY_WORDS)
    )


def _compute_distances_arrow(
    left: pa.Array, right: pa.Array, bounds: pa.Array
) -> pa.Array:
    both_valid = left.is_valid().to_numpy(
        zero_copy_only=False
    ) & right.is_valid().to_numpy(zero_copy_only=False)
    bound = np.where(both_valid, bounds.fill_null(-1).to_numpy(), -1)
    distance = _compute_bounded_distances(
        _TextSlices.of(left), _TextSlices.of(right), bound
    )
    return pa.array(distance, pa.int32(), mask=distance > bound)


def _compute_bounded_distances(
    left: _TextSlices, right: _TextSlices, bound: np.ndarray
) -> np.ndarray:
    rows, columns = _strip_common_affixes(left, right)
    distance = np.abs(rows.length - columns.length)
    is_pending = (distance <= bound) & (np.minimum(rows.length, columns.length) > 0)
    is_narrow = (
        is_pending
        & (bound <= _MAX_SINGLE_WORD_EDITS)
        & (columns.length <= _JOINT_COLUMNS)
    )
    _sweep_narrow_bands(rows, columns, bound, np.flatnonzero(is_narrow), distance)

    pairs = np.flatnonzero(is_pending & ~is_narrow)
    edit_limit = _INITIAL_WIDE_EDITS
    while len(pairs):
        distance[pairs] = np.abs(rows.length - columns.length)[pairs]
        _sweep_wide_bands(
            rows,
            columns,
            np.minimum(bound, edit_limit),
            pairs[distance[pairs] <= edit_limit],
            distance,
        )
        pairs = pairs[np.minimum(distance, bound)[pairs] > edit_limit]
        edit_limit = 2 * edit_limit
    return distance


def _strip_common_affixes(left: _TextSlices, right: _TextSlices) -> list[_TextSlices]:
    """Strip the common prefix and suffix from each pair. Neither affects the edit distance."""

    def common_affix_length(limit: np.ndarray, backwards: bool) -> np.ndarray:
        count, pairs, offset, size = (
            np.zeros_like(limit),
            np.flatnonzero(limit),
            0,
            _STRIDE,
        )
        while len(pairs):
            left_chars, right_chars = (
                side.read(
                    pairs,
                    side.length[pairs] - offset - size if backwards else offset,
                    size,
                )
                for side in (left, right)
            )
            mismatches = (left_chars != right_chars)[:, :: -1 if backwards else 1]
            count[pairs] += np.where(
                mismatches.any(axis=1), mismatches.argmax(axis=1), size
            )
            offset = size = offset + size
            pairs = pairs[(count[pairs] == offset) & (limit[pairs] > offset)]
        return np.minimum(count, limit)

    min_length = np.minimum(left.length, right.length)
    prefix_len = common_affix_length(min_length, backwards=False)
    suffix_len = common_affix_length(min_length - prefix_len, backwards=True)
    return [
        _TextSlices(
            side.characters,
            side.start + prefix_len,
            side.length - prefix_len - suffix_len,
        )
        for side in (left, right)
    ]


def _advance_band(
    vp: _Bits, vn: _Bits, match_mask: _Bits, band_mask: int
) -> tuple[_Bits, _Bits, _Bits]:
    """Move the band one column right and one row down. Return ``vp``, ``vn`` and the zero diagonal deltas ``d0``."""
    d0 = ((((match_mask & vp) + vp) ^ vp) | match_mask | vn) & band_mask
    hp = vn | ((d0 | vp) ^ band_mask)
    d0_shifted = d0 >> 1
    return (d0 & vp) | ((d0_shifted | hp) ^ band_mask), d0_shifted & hp, d0


def _build_match_masks(row_chars: np.ndarray, column_chars: np.ndarray) -> np.ndarray:
    """Build a 64-bit mask per column and pair, marking the row characters in the band that match the column's."""
    row_chars = row_chars.T.copy()
    column_chars = column_chars.T.copy()
    n_bits = len(row_chars) - len(column_chars) + 1
    masks = np.zeros((*column_chars.shape, 8), np.uint8)
    for first_bit in range(0, n_bits, 8):
        byte = np.zeros(column_chars.shape, np.uint8)
        for bit in reversed(range(first_bit, min(first_bit + 8, n_bits))):
            byte += byte
            byte += (row_chars[bit : bit + len(column_chars)] == column_chars).view(
                np.uint8
            )
        masks[:, :, first_bit // 8] = byte
    return masks.view("<u8")[:, :, 0]


def _sweep_narrow_bands(
    rows: _TextSlices,
    columns: _TextSlices,
    bound: np.ndarray,
    pairs: np.ndarray,
    distance: np.ndarray,
) -> None:
    """Update ``distance`` in place for ``pairs``, adding the deltas along the diagonal that ends in the final cell."""
    length_diff = (rows.length - columns.length)[pairs]
    band_mask = (1 << 64) - 1
    offset = 0
    n_above = (bound[pairs] - length_diff) // 2
    vn, diagonal = (np.uint64(1) << n_above.astype(np.uint64)) - 1, np.uint64(1) << (
        n_above + length_diff
    ).astype(np.uint64)
    vp = ~vn
    while len(pairs):
        n_bits = int(bound[pairs].max()) + 1
        steps = np.arange(offset, offset + _STRIDE)
        masks = _build_match_masks(
            rows.read(pairs, offset - n_above, _STRIDE + n_bits - 1),
            columns.read(pairs, offset, _STRIDE),
        )
        d0 = np.empty_like(masks)
        for step, match_mask in enumerate(masks):
            vp, vn, d0[step] = _advance_band(vp, vn, match_mask, band_mask)
        distance[pairs] += (
            ((d0 & diagonal) == 0) & (steps[:, None] < columns.length[pairs])
        ).sum(axis=0)

        offset += _STRIDE
        is_active = (distance[pairs] <= bound[pairs]) & (columns.length[pairs] > offset)
        pairs, n_above, diagonal, vp, vn = (
            arr[is_active] for arr in (pairs, n_above, diagonal, vp, vn)
        )


def _sweep_wide_bands(
    rows: _TextSlices,
    columns: _TextSlices,
    bound: np.ndarray,
    pairs: np.ndarray,
    distance: np.ndarray,
) -> None:
    """Like ``_sweep_narrow_bands``, for any band width. Bands are packed into one integer, at least a byte apart."""
    length_diff = (rows.length - columns.length)[pairs]
    n_bytes = int(bound[pairs].max(initial=0)) // 8 + 2
    offset = 0
    n_above = (bound[pairs] - length_diff) // 2
    bit = np.arange(8 * n_bytes)
    diagonal_bit = (n_above + length_diff)[:, None]
    in_band = bit <= bound[pairs, None]
    is_above = bit < n_above[:, None]
    state = np.packbits(
        [in_band ^ is_above, is_above, in_band, bit == diagonal_bit],
        axis=-1,
        bitorder="little",
    )
    while len(pairs):
        steps = np.arange(offset, offset + _STRIDE)
        row_chars = rows.read(pairs, offset - n_above, _STRIDE + len(bit) - 1)
        matches = (
            sliding_window_view(row_chars, len(bit), axis=1)
            == columns.read(pairs, offset, _STRIDE)[:, :, None]
        )
        matches = np.packbits(matches, bitorder="little").reshape(-1, _STRIDE, n_bytes)
        # Treat everything past a pair's last column as a match so that its distance does not increase.
        matches[steps >= columns.length[pairs, None]] = 0xFF

        (vp, vn, band_mask, diagonal), d0_sum = (
            int.from_bytes(arr.tobytes(), "little") for arr in state
        ), 0
        for match_mask in matches.swapaxes(0, 1).copy():
            vp, vn, d0 = _advance_band(
                vp, vn, int.from_bytes(match_mask, "little") & band_mask, band_mask
            )
            d0_sum += d0 & diagonal
        state[0], state[1], packed_counts = (
            np.frombuffer(value.to_bytes(state[0].size, "little"), np.uint8).reshape(
                -1, n_bytes
            )
            for value in (vp, vn, d0_sum)
        )
        d0_count = (
            np.take_along_axis(packed_counts, diagonal_bit // 8 + [0, 1], axis=1).view(
                "<u2"
            )
            >> diagonal_bit % 8
        )
        distance[pairs] += _STRIDE - d0_count.ravel()

        offset += _STRIDE
        is_active = (distance[pairs] <= bound[pairs]) & (columns.length[pairs] > offset)
        pairs, n_above, diagonal_bit, state = (
            pairs[is_active],
            n_above[is_active],
            diagonal_bit[is_active],
            state[:, is_active],
        )
