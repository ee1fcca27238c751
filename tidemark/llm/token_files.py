"""File storage for token ids, with random access to individual documents.

Each file contains one Zstandard frame per document, storing token ids as 2-byte little-endian integers (4-byte for
larger vocabularies). These are followed by a skippable frame with the byte width and document ids, then the seek table.
Files cover ascending document id ranges and are listed in the ``manifest`` Parquet table, which is written last.

Executors access the folder through ``pyarrow.fs``, so any shared storage with a URI that it supports will work. Paths
without a scheme resolve against Spark's default file system.
"""

from __future__ import annotations

import json
import re
import uuid
from collections.abc import Collection, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import chain, pairwise
from urllib.parse import quote

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, col, exists, lit, xxhash64

from tidemark.llm.arrays import (
    SLICE_BYTES,
    to_binary_array,
    to_list_array,
    lengths_to_offsets,
    slice_by_size,
    slice_texts,
)
from tidemark.llm.runtime import Batches, map_batches, releasing_shuffles
from tidemark.llm.seekable import CorruptFileError, SeekableReader, SeekableWriter
from tidemark.llm.tokenizing import TextEncoder
from tidemark.sources.folders import Folder

_MANIFEST_SCHEMA = (
    "file string, first_id bigint, last_id bigint, n_documents bigint, n_tokens bigint"
)

Document = tuple[int | None, bytes]


@dataclass(frozen=True)
class TokenFiles:
    folder: Folder

    def write(
        self,
        docs: DataFrame,
        encoder: TextEncoder,
        end_id: int,
        file_tokens: int = 1 << 27,
        id_col: str = "doc_id",
        text_col: str = "text",
    ) -> TokenFiles:
        """Tokenize each text, append ``end_id`` and write the documents in ascending order of their integer ids.

        Null texts are treated as empty and produce only ``end_id``. Null ids sort last. Rows with duplicate ids are
        all written, ordered by text hash. Other columns are ignored, and empty input produces no token files.

        Files get their final name only once complete, and task retries write identical bytes. Raises if the folder
        already has a committed manifest or is on a file system that Arrow cannot open.
        """
        uri = self._address()
        manifest = self.folder / "manifest"
        if manifest.contains("_SUCCESS"):
            raise FileExistsError(f"{self.folder} holds token files already")
        width = 2 if max(encoder.vocabulary_size, end_id + 1) <= 1 << 16 else 4
        broadcast_encoder = docs.sparkSession.sparkContext.broadcast(encoder)

        texts = docs.select(
            col(id_col).cast("bigint").alias("id"), col(text_col).alias("text")
        )
        sort_keys = [asc_nulls_last("id"), xxhash64("text")]
        sorted_texts = texts.repartitionByRange(*sort_keys).sortWithinPartitions(
            *sort_keys
        )
        write_range = partial(
            _write_range, uri, broadcast_encoder, end_id, width, file_tokens
        )
        files = map_batches(sorted_texts, write_range, _MANIFEST_SCHEMA)

        # This unpartitioned window processes only one row per file.
        start = F.sum("n_tokens").over(Window.orderBy("file")) - col("n_tokens")
        with releasing_shuffles(docs.sparkSession):
            files.withColumn("start", start).write.parquet(str(manifest), mode="append")
        return self

    def manifest(self) -> DataFrame:
        """Return one row per ``file`` with its id range, document and token counts, and ``start`` token offset."""
        return self.folder.spark.read.schema(
            f"{_MANIFEST_SCHEMA}, start bigint"
        ).parquet(str(self.folder / "manifest"))

    def read(
        self, doc_ids: Collection[int] | None = None, as_bytes: bool = False
    ) -> DataFrame:
        """Read all documents, or read and decompress only the frames for ``doc_ids``.

        Returns ``doc_id``, ``start`` (global token offset), ``n_tokens`` and ``ids``, which is an array, or packed
        little-endian 32-bit integers if ``as_bytes`` is set. A frame checksum mismatch fails the job.
        """
        files = self.manifest()
        requested_ids = None if doc_ids is None else frozenset(doc_ids)
        if requested_ids is not None:
            id_array = lit(sorted(requested_ids)).cast("array<bigint>")
            files = files.filter(
                exists(
                    id_array,
                    lambda doc_id: doc_id.between(col("first_id"), col("last_id")),
                )
            )
        schema = f"doc_id bigint, start bigint, n_tokens bigint, ids {'binary' if as_bytes else 'array<int>'}"
        repartitioned = files.repartition(max(files.count(), 1))
        return map_batches(
            repartitioned,
            partial(_read_files, self._address(), requested_ids, as_bytes),
            schema,
        )

    def _address(self) -> str:
        uri = self.folder.qualified().path
        try:
            _file_system(uri)
        except (pa.ArrowException, OSError) as error:
            raise ValueError(f"token files cannot be kept in {uri}: {error}") from error
        return uri


def _file_system(uri: str) -> tuple[fs.FileSystem, str]:
    """Resolve a URI to an Arrow file system and path. Hadoop and Spark use other S3 schemes and unescaped paths."""
    return fs.FileSystem.from_uri(quote(re.sub("^s3[an]:", "s3:", uri), safe=":/@"))


def _encode(
    encoder: TextEncoder, end_id: int, width: int, batches: Batches
) -> Iterator[Document]:
    for batch in batches:
        for row_slice in slice_texts(batch["text"]):
            ids, lengths = encoder.encode(batch["text"][row_slice])
            content = (
                np.insert(ids, np.cumsum(lengths), end_id)
                .astype(f"<u{width}")
                .tobytes()
            )
            bounds = pairwise((lengths_to_offsets(lengths + 1) * width).tolist())
            yield from zip(
                batch["id"][row_slice].to_pylist(),
                (content[start:stop] for start, stop in bounds),
            )


def _write_range(
    folder: str,
    encoder: Broadcast,
    end_id: int,
    width: int,
    file_tokens: int,
    batches: Batches,
) -> Batches:
    documents = _encode(encoder.value, end_id, width, batches)
    for file_index, first_doc in enumerate(documents):
        name = f"tokens-{TaskContext.get().partitionId():08d}-{file_index:06d}.zst"
        yield _write_file(
            folder, name, chain([first_doc], documents), width, file_tokens
        )


def _write_file(
    folder: str, name: str, documents: Iterator[Document], width: int, file_tokens: int
) -> pa.RecordBatch:
    """Write documents until ``file_tokens`` is reached or the input is exhausted, and return the manifest row."""
    file_system, path = _file_system(folder)
    file_system.create_dir(path)
    temp_path = f"{path}/_draft-{uuid.uuid4().hex}"
    doc_ids = []
    n_tokens = 0
    with file_system.open_output_stream(
        temp_path, compression=None, buffer_size=SLICE_BYTES
    ) as sink:
        writer = SeekableWriter(sink)
        for doc_id, content in documents:
            writer.add_frame(content)
            doc_ids.append(doc_id)
            n_tokens += len(content) // width
            if n_tokens >= file_tokens:
                break
        writer.add_note(json.dumps({"width": width, "doc_ids": doc_ids}).encode())
        writer.finish()
    file_system.move(temp_path, f"{path}/{name}")

    last_id = max((x for x in doc_ids if x is not None), default=None)
    stats = {
        "first_id": doc_ids[0],
        "last_id": last_id,
        "n_documents": len(doc_ids),
        "n_tokens": n_tokens,
    }
    return pa.record_batch(
        {"file": [name]}
        | {key: pa.array([value], pa.int64()) for key, value in stats.items()}
    )


def _read_files(
    folder: str, wanted: frozenset[int] | None, as_bytes: bool, batches: Batches
) -> Batches:
    file_system, path = _file_system(folder)
    for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
        with file_system.open_input_file(f"{path}/{entry['file']}") as source:
            try:
                yield from _read_file(
                    SeekableReader(source), entry["start"], wanted, as_bytes
                )
            except CorruptFileError as error:
                raise CorruptFileError(f"{folder}/{entry['file']}: {error}") from error


def _read_file(
    reader: SeekableReader, start: int, wanted: frozenset[int] | None, as_bytes: bool
) -> Batches:
    metadata = json.loads(reader.note(len(reader.sizes) - 1))
    doc_ids = pa.array(metadata["doc_ids"], pa.int64())
    lengths = reader.sizes[:-1] // metadata["width"]
    starts = start + lengths_to_offsets(lengths)
    selected_frames = np.flatnonzero(
        [wanted is None or doc_id in wanted for doc_id in metadata["doc_ids"]]
    )
    for frame_slice in slice_by_size(reader.sizes[selected_frames], SLICE_BYTES):
        frames = selected_frames[frame_slice]
        ids = np.frombuffer(
            b"".join(reader.frames(frames)), f"<u{metadata['width']}"
        ).astype("<i4")
        yield pa.record_batch(
            {
                "doc_id": doc_ids.take(frames),
                "start": starts[frames],
                "n_tokens": lengths[frames],
                "ids": (
                    to_binary_array(ids, 4 * lengths[frames])
                    if as_bytes
                    else to_list_array(ids, lengths[frames])
                ),
            }
        )
