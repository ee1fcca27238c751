"""NumPy helpers for ragged arrays: many short sequences stored contiguously in one flat array."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import suppress

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard

SLICE_BYTES = 1 << 20

# Fibonacci hashing multiplier, 2^64 divided by the golden ratio: an odd number whose multiples are evenly distributed.
GOLDEN_RATIO_64 = 0x9E3779B97F4A7C15


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each sequence, followed by the end offset of the last one."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def parent_indices(lengths: np.ndarray) -> np.ndarray:
    """Return the index of the sequence that each element belongs to."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the index ranges ``start .. start + length - 1`` into one array."""
    offsets = lengths_to_offsets(lengths)
    indices = np.repeat(starts - offsets[:-1], lengths)
    indices += np.arange(offsets[-1])
    return indices


def segment_sums(values: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Sum each sequence along the last axis. Empty sequences sum to 0."""
    sums = np.zeros(
        (*values.shape[:-1], len(lengths)),
        np.float64 if values.dtype.kind == "f" else np.int64,
    )
    nonempty = lengths > 0
    sums[..., nonempty] = np.add.reduceat(
        values, lengths_to_offsets(lengths)[:-1][nonempty], axis=-1, dtype=sums.dtype
    )
    return sums


def run_starts(sorted_values: np.ndarray) -> np.ndarray:
    """Return a boolean mask of the first element in each run of equal values."""
    mask = np.ones(len(sorted_values), bool)
    np.not_equal(sorted_values[1:], sorted_values[:-1], out=mask[1:])
    return mask


def run_lengths(start_mask: np.ndarray) -> np.ndarray:
    """Return the length of each run, given a boolean mask of run starts."""
    return np.diff(np.flatnonzero(start_mask), append=len(start_mask))


def mix_bits(values: np.ndarray) -> np.ndarray:
    """Mix 64-bit integers so that the high bits depend on all input bits."""
    return (values ^ (values >> np.uint64(32))) * np.uint64(GOLDEN_RATIO_64)


def argsort_hashes(hashes: np.ndarray) -> np.ndarray:
    """Return the indices that stably sort 64-bit hashes.

    Packing the indices into the low bits of the sort keys makes this several times faster than ``argsort``.
    """
    index_mask = np.uint64((1 << len(hashes).bit_length()) - 1)
    order = hashes & ~index_mask
    order |= np.arange(len(hashes), dtype=np.uint64)
    order.sort()
    order &= index_mask
    order = order.view(np.int64)
    presorted = hashes[order]
    return (
        order[np.argsort(presorted, kind="stable")]
        if (presorted[1:] < presorted[:-1]).any()
        else order
    )


def to_list_array(values: np.ndarray | pa.Array, lengths: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(
        pa.array(lengths_to_offsets(lengths), pa.int32()), values
    )


def unpack_list_array(lists: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened values and lengths of Arrow lists, treating nulls as empty."""
    return (
        lists.flatten().to_numpy(zero_copy_only=False),
        pc.list_value_length(lists).fill_null(0).to_numpy(),
    )


def to_binary_array(data: np.ndarray, lengths: np.ndarray) -> pa.BinaryArray:
    offsets = pa.array(lengths_to_offsets(lengths), pa.int32()).buffers()[1]
    return pa.Array.from_buffers(
        pa.binary(), len(lengths), [None, offsets, pa.py_buffer(data)]
    )


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and byte lengths of Arrow strings, treating nulls as empty."""
    binary = texts.cast(pa.binary()).fill_null(b"")
    _, offsets, data = binary.buffers()
    offsets = np.frombuffer(offsets, np.int32, len(binary) + 1, 4 * binary.offset)
    return np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]], np.diff(
        offsets
    )


def code_points(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated code points and character lengths of Arrow strings, treating nulls as empty.

    Each invalid UTF-8 byte counts as one code point.
    """
    binary = texts.cast(pa.binary()).fill_null(b"")

    # Fast path: if every string is valid UTF-8, decode the whole buffer at once.
    with suppress(pa.ArrowInvalid):
        lengths = pc.utf8_length(binary.cast(pa.string())).to_numpy().astype(np.int64)
        return (
            np.frombuffer(
                str(text_bytes(binary)[0], "utf-8").encode("utf-32-le"), "<u4"
            ),
            lengths,
        )
    decoded = [text.decode(errors="surrogateescape") for text in binary.to_pylist()]
    characters = np.frombuffer(
        "".join(decoded).encode("utf-32-le", "surrogatepass"), "<u4"
    )
    return characters, np.fromiter(map(len, decoded), np.int64, len(decoded))


def slice_by_size(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield consecutive slices, ending each at the item that brings its total size to at least ``limit``."""
    offsets, start = lengths_to_offsets(sizes), 0
    while start < len(sizes):
        stop = min(int(np.searchsorted(offsets, offsets[start] + limit)), len(sizes))
        yield slice(start, stop)
        start = stop


def slice_texts(texts: pa.Array, limit: int = SLICE_BYTES) -> Iterator[slice]:
    """Batch whole texts into slices of about ``limit`` bytes, or token lists into slices of about ``limit`` tokens."""
    sizes = (
        pc.list_value_length(texts)
        if pa.types.is_list(texts.type)
        else pc.binary_length(texts)
    )
    return slice_by_size(sizes.fill_null(0).to_numpy(), limit)


def pack(values: np.ndarray) -> bytes:
    """Compress non-negative integers. Values are split into byte planes, so unused high bytes take no space."""
    width = max(1, (int(values.max(initial=0)).bit_length() + 7) // 8)
    planes = np.empty((width, values.size), np.uint8)
    for byte_index, plane in enumerate(planes):
        plane[:] = values.ravel() >> 8 * byte_index
    compressor = zstandard.ZstdCompressor(level=1).compressobj(size=planes.size)
    blocks = [
        compressor.compress(p.tobytes())
        + compressor.flush(zstandard.COMPRESSOBJ_FLUSH_BLOCK)
        for p in planes
    ]
    return b"".join([bytes([width]), *blocks, compressor.flush()])


def unpack(packed: bytes, dtype: type = np.int64) -> np.ndarray:
    """Decompress the output of ``pack`` into a flat array of 64-bit integers."""
    planes = np.frombuffer(
        zstandard.decompress(memoryview(packed)[1:]), np.uint8
    ).reshape(packed[0], -1)
    value_bytes = np.zeros((planes.shape[1], 8), np.uint8)
    for byte_index, plane in enumerate(planes):
        value_bytes[:, byte_index] = plane
    return value_bytes.view(dtype).ravel()
