"""Test that token files round-trip the exact token IDs produced by tokenizing each full text."""

import io
import random
import zlib
from itertools import accumulate
from pathlib import Path
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pytest
import zstandard
from tokenizers import Tokenizer

from tests.llm.corpora import (
    to_multiset,
    documents,
    make_edge_case_documents,
    generate_text,
    write_corpus,
)
from tidemark.llm import queries, token_files, tokenizing
from tidemark.llm.seekable import CorruptFileError, SeekableReader, SeekableWriter
from tidemark.llm.token_files import TokenFiles
from tidemark.llm.tokenizing import TextEncoder

FRAMES = [b"first", b"", random.Random(0).randbytes(3000), b"last" * 500]


def build_seekable_file() -> bytes:
    sink = io.BytesIO()
    writer = SeekableWriter(sink)
    for content in FRAMES:
        writer.add_frame(content)
    writer.add_note(b"a note")
    writer.finish()
    return sink.getvalue()


def test_seekable_file_is_valid_zstandard():
    stream = zstandard.ZstdDecompressor().stream_reader(
        io.BytesIO(build_seekable_file()), read_across_frames=True
    )
    assert stream.read() == b"".join(FRAMES)


def test_corruption_is_isolated_to_one_frame():
    # Deliberately corrupt the third frame by flipping one bit.
    corrupted = bytearray(build_seekable_file())
    corrupted[1000] ^= 1
    reader = SeekableReader(io.BytesIO(corrupted))
    assert (
        list(reader.frames(np.array([3, 0, 1]))) == [FRAMES[3], *FRAMES[:2]]
        and reader.note(4) == b"a note"
    )
    with pytest.raises(CorruptFileError, match="frame 2"):
        list(reader.frames(np.array([2])))


@pytest.mark.parametrize(
    "part", [slice(0), slice(-1), slice(10, None), slice(-20, None)]
)
def test_rejects_truncated_file(part):
    with pytest.raises(CorruptFileError):
        SeekableReader(io.BytesIO(build_seekable_file()[part]))


def test_normalizes_s3a_scheme_to_s3(monkeypatch):
    monkeypatch.setattr(
        token_files, "fs", SimpleNamespace(FileSystem=SimpleNamespace(from_uri=str))
    )
    # These are dummy URIs and are never opened.
    assert token_files._file_system("s3a://example/tokens") == "s3://example/tokens"
    assert token_files._file_system("hdfs:///tokens") == "hdfs:///tokens"


def test_path_without_scheme_uses_default_file_system(spark, output, tokenizer_dir):
    docs_df = documents(spark, [(1, "a")])
    encoder = TextEncoder.from_file(f"{tokenizer_dir}/word_bpe_49k.json")
    assert (
        TokenFiles(output / "100% odd").write(docs_df, encoder, 2).read().count() == 1
    )

    hadoop_conf = spark.sparkContext._jsc.hadoopConfiguration()
    original_fs = hadoop_conf.get("fs.defaultFS")
    hadoop_conf.set(
        f"fs.viewfs.mounttable.example.link.{output}", f"file://{output}-elsewhere"
    )
    hadoop_conf.set("fs.defaultFS", "viewfs://example/")
    try:
        with pytest.raises(ValueError, match=f"viewfs://example{output}/tokens"):
            TokenFiles(output / "tokens").write(docs_df, encoder, 2)
    finally:
        hadoop_conf.set("fs.defaultFS", original_fs)
    assert output.names() == ["100% odd"]


def test_query_reports_offset_and_checksum_per_document(spark, tmp_path, tokenizer_dir):
    rows = make_edge_case_documents()[:9]
    tokenizer = Tokenizer.from_file(f"{tokenizer_dir}/{queries.WORD_TOKENIZER}")
    ids = [
        np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2], "<u4"
        )
        for _, text in rows
    ]
    expected = zip(
        [doc_id for doc_id, _ in rows],
        [0, *accumulate(map(len, ids))],
        map(len, ids),
        map(zlib.crc32, ids),
    )
    assert to_multiset(
        queries.token_file_contents(spark, write_corpus(tmp_path, rows[::-1]))
    ) == to_multiset(expected)


def test_per_word_encoding_matches_tokenizer_with_small_cache(
    tokenizer_dir, monkeypatch
):
    monkeypatch.setattr(tokenizing, "_CACHE_SLOTS", 16)
    monkeypatch.setattr(tokenizing, "_CACHE_IDS", 300)
    path = f"{tokenizer_dir}/word_bpe_49k.json"
    rng = random.Random(0)
    tokenizer = Tokenizer.from_file(path)
    encoder = TextEncoder.from_file(path, by_word=True)
    fragments = [
        *"ab'sΣİé1.^ \t\n\x0b\x0c\r\x1c\x85 ́ \x00😀",
        "<|endoftext|>",
        "'re",
        " ",
        " the ",
    ]
    fragments += [*",!?;:日J̌", "word", "<|ENDOFTEXT|>", " plain words "]
    for _ in range(500):
        texts = ["".join(rng.choices(fragments, k=rng.randrange(20))) for _ in range(5)]
        ids, lengths = encoder.encode(pa.array(texts))
        expected = [
            tokenizer.encode(text, add_special_tokens=False).ids for text in texts
        ]
        assert [
            part.tolist() for part in np.split(ids, np.cumsum(lengths)[:-1])
        ] == expected


def test_per_word_encoding_rejects_whitespace_preserving_tokenizer(tokenizer_dir):
    with pytest.raises(ValueError, match="white space"):
        TextEncoder.from_file(f"{tokenizer_dir}/byte_bpe_50k.json", by_word=True)


@pytest.mark.parametrize(
    "name, by_word, end_id",
    [("word_bpe_49k.json", True, 2), ("byte_bpe_50k.json", False, 70_000)],
)
def test_files_contain_all_documents_in_order(
    spark, output, tokenizer_dir, set_conf, name, by_word, end_id
):
    set_conf({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    rng = random.Random(0)
    path = f"{tokenizer_dir}/{name}"
    rows = [
        (doc_id, generate_text(rng, rng.randrange(80)))
        for doc_id in rng.sample(range(200), 200)
    ] + make_edge_case_documents()
    docs_df = documents(spark, rows)
    encoder = TextEncoder.from_file(path, by_word)
    tokenizer = Tokenizer.from_file(path)
    files = TokenFiles(output).write(docs_df, encoder, end_id, file_tokens=1000)

    stored = sorted(files.read().collect(), key=lambda row: row.start)
    expected = [
        (doc_id, (*tokenizer.encode(text or "", add_special_tokens=False).ids, end_id))
        for doc_id, text in rows
    ]
    assert to_multiset((row.doc_id, tuple(row.ids)) for row in stored) == to_multiset(
        expected
    )
    assert [row.doc_id for row in stored] == sorted(
        doc_id for doc_id, _ in rows if doc_id is not None
    ) + [None] * 2
    assert [row.start for row in stored] == [
        0,
        *accumulate(row.n_tokens for row in stored[:-1]),
    ]
    assert len(list(Path(output.path).glob("*.zst"))) == files.manifest().count() > 8

    requested_ids = {3, 4, 150, 9005, 777}
    assert sorted(files.read(requested_ids).collect()) == sorted(
        row for row in stored if row.doc_id in requested_ids
    )
    with pytest.raises(FileExistsError):
        files.write(docs_df, encoder, end_id)
