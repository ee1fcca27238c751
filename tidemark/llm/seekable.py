"""Read and write the Zstandard Seekable Format: independent frames followed by a seek table of sizes and checksums.

Any Zstandard tool can decompress the whole file. The seek table allows random access to individual frames.
"""

from __future__ import annotations

import struct
from collections.abc import Iterator
from typing import BinaryIO

import numpy as np
import xxhash
import zstandard

from tidemark.llm.arrays import lengths_to_offsets, slice_by_size

# The format's magic numbers, flags and little-endian record layouts.
_METADATA_MAGIC = 0x184D2A50
_SEEK_TABLE_MAGIC = 0x184D2A5E
_FOOTER_MAGIC = 0x8F92EAB1
_HAS_CHECKSUMS = 0x80
_SKIPPABLE_HEADER = struct.Struct("<II")
_ENTRY = struct.Struct("<III")
_FOOTER = struct.Struct("<IBI")

_READ_BYTES = 4 << 20


class CorruptFileError(ValueError):
    """Raised when a file is truncated or does not match its seek table."""


class SeekableWriter:
    def __init__(self, sink: BinaryIO, level: int = 3) -> None:
        self._sink = sink
        self._compressor = zstandard.ZstdCompressor(level=level)
        self._table = bytearray()

    def add_frame(self, content: bytes) -> None:
        self._append(self._compressor.compress(content), content)

    def add_note(self, content: bytes) -> None:
        """Write a skippable metadata frame. Its payload is compressed and has its own checksum."""
        payload = zstandard.ZstdCompressor(write_checksum=True).compress(content)
        self._append(
            _SKIPPABLE_HEADER.pack(_METADATA_MAGIC, len(payload)) + payload, b""
        )

    def finish(self) -> None:
        footer = _FOOTER.pack(
            len(self._table) // _ENTRY.size, _HAS_CHECKSUMS, _FOOTER_MAGIC
        )
        self._sink.write(
            _SKIPPABLE_HEADER.pack(_SEEK_TABLE_MAGIC, len(self._table) + len(footer))
            + self._table
            + footer
        )

    def _append(self, frame: bytes, content: bytes) -> None:
        self._sink.write(frame)
        self._table += _ENTRY.pack(len(frame), len(content), _checksum(content))


class SeekableReader:
    def __init__(self, source: BinaryIO) -> None:
        self._source = source
        file_size = source.seek(0, 2)
        num_frames, flags, magic = _FOOTER.unpack(
            self._read(file_size - _FOOTER.size, file_size)
        )
        if magic != _FOOTER_MAGIC or flags != _HAS_CHECKSUMS:
            raise CorruptFileError(
                "the file does not end with a seek table that has checksums"
            )

        table_start = file_size - _FOOTER.size - num_frames * _ENTRY.size
        entries = np.frombuffer(
            self._read(table_start, file_size - _FOOTER.size), "<u4"
        ).reshape(num_frames, 3)
        self._stored_sizes, self.sizes, self._checksums = entries.astype(np.int64).T
        self._starts = lengths_to_offsets(self._stored_sizes)
        if self._starts[-1] + _SKIPPABLE_HEADER.size != table_start:
            raise CorruptFileError(
                "the seek table does not add up to the size of the file"
            )

    def frames(self, frame_indices: np.ndarray) -> Iterator[bytes]:
        """Yield the given frames, decompressed and verified. Only these are read, and adjacent reads are coalesced."""
        for run in np.split(
            frame_indices, np.flatnonzero(np.diff(frame_indices) != 1) + 1
        ):
            for chunk in slice_by_size(self._stored_sizes[run], _READ_BYTES):
                offsets = self._starts[run[chunk][0] : run[chunk][-1] + 2].tolist()
                buffer = memoryview(self._read(offsets[0], offsets[-1]))
                for frame_index, start, stop in zip(
                    run[chunk].tolist(), offsets, offsets[1:]
                ):
                    content = _decompress(
                        buffer[start - offsets[0] : stop - offsets[0]], frame_index
                    )
                    if (
                        len(content) != self.sizes[frame_index]
                        or _checksum(content) != self._checksums[frame_index]
                    ):
                        raise CorruptFileError(
                            f"frame {frame_index} does not match its checksum"
                        )
                    yield content

    def note(self, frame_index: int) -> bytes:
        start, stop = self._starts[frame_index : frame_index + 2].tolist()
        return _decompress(
            self._read(start + _SKIPPABLE_HEADER.size, stop), frame_index
        )

    def _read(self, start: int, stop: int) -> bytes:
        if start < 0:
            raise CorruptFileError("the file is shorter than its seek table")
        self._source.seek(start)
        return self._source.read(stop - start)


def _checksum(content: bytes) -> int:
    return xxhash.xxh64_intdigest(content) & 0xFFFFFFFF


def _decompress(frame: bytes | memoryview, frame_index: int) -> bytes:
    try:
        return zstandard.decompress(frame)
    except zstandard.ZstdError as error:
        raise CorruptFileError(f"frame {frame_index} cannot be decompressed") from error
