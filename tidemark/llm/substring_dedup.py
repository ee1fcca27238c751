"""Substring deduplication: remove passages shared with an earlier document, using Aho-Corasick automata.

``passages`` verifies which passages are duplicated and extracts their text from the documents where they first occur.
They are sharded by the document blocks that may repeat them, so no automaton grows with the corpus or is broadcast.
Each block compiles its own shard and streams all its documents through it. A word is removed only on an exact match
with the words of an earlier document, so hash collisions can never cause a removal.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from typing import Any, NamedTuple

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import ArrayType, StructType

from tidemark.llm.arrays import slice_texts
from tidemark.llm.passages import DocumentBlocks
from tidemark.llm.runtime import Workspace, store

_IS_WORD_BYTE = np.array([not bytes([byte]).isspace() for byte in range(256)])


class _Span(NamedTuple):
    first_word: int
    n_words: int
    earlier_id: Any


@dataclass(frozen=True)
class SubstringDedup:
    """Removes every run of ``window`` consecutive words that also occurs in a document with a smaller id.

    Words are compared exactly and whitespace is ignored. ``block_bytes`` of documents share one shard of passages,
    and each automaton is built from ``automaton_bytes`` of passages. Neither setting affects the result.
    """

    window: int = 13
    block_bytes: int = 1 << 20
    automaton_bytes: int = 1 << 19

    def __post_init__(self) -> None:
        if self.window < 2 or min(self.block_bytes, self.automaton_bytes) < 1:
            raise ValueError(
                "a window needs at least two words, and sizes must be positive"
            )

    def apply(
        self, docs: DataFrame, id_col: str = "doc_id", text_col: str = "text"
    ) -> DataFrame:
        """Return each input row's id, deduplicated text, ``n_words``, ``n_removed`` and ``removed`` spans.

        Each span has a zero-based ``first_word``, its ``n_words`` and the smallest ``earlier_id`` that contains one of
        its windows. Whitespace after a removed word is also removed; all other whitespace is preserved. Windows are
        matched against the original input, and texts are never truncated.

        Null texts and texts shorter than a window are unchanged. Null ids sort last. A text is not deduplicated against
        itself or against rows with the same id, so duplicate rows get the same result. Other columns are ignored, and
        an empty input gives an empty result.
        """
        texts_df = docs.select(col(id_col).alias("id"), col(text_col).alias("text"))
        with Workspace() as workspace:
            blocks = DocumentBlocks(workspace, texts_df, self.window, self.block_bytes)
            span_type = StructType.fromDDL("first_word bigint, n_words bigint").add(
                "earlier_id", blocks.id_type
            )
            schema = StructType.fromDDL("text string, n_words bigint, n_removed bigint")
            schema.add("id", blocks.id_type).add("removed", ArrayType(span_type))
            clean_block = partial(
                _clean_block, self.automaton_bytes, to_arrow_schema(schema)
            )
            cleaned_df = store(
                blocks.beside(blocks.recurring_passages(), clean_block, schema),
                "without-passages",
            )
        renamed_cols = [col("id").alias(id_col), col("text").alias(text_col)]
        return cleaned_df.select(*renamed_cols, "n_words", "n_removed", "removed")


def _clean_block(
    automaton_bytes: int, schema: pa.Schema, rows: pa.Table, passages: pa.Table
) -> pa.Table:
    # Unlike strings, bytes split on ASCII whitespace only.
    ids = rows["id"].to_pylist()
    texts = rows["text"].cast(pa.binary()).fill_null(b"").to_pylist()
    padded_texts = [_pad_words(text.split()) for text in texts]
    spans_by_doc: list[list[_Span]] = [[] for _ in texts]
    for automaton in _build_automata(passages, automaton_bytes):
        for i, padded_text in enumerate(padded_texts):
            spans_by_doc[i] = _merge_spans(
                [*spans_by_doc[i], *_find_occurrences(automaton, padded_text, ids[i])]
            )

    is_null = rows["text"].is_null().to_numpy(zero_copy_only=False)
    columns = {
        "text": pa.array(
            list(map(_remove_spans, texts, spans_by_doc)), pa.binary(), mask=is_null
        ).view(pa.string()),
        "n_words": [padded_text.count(" ") - 1 for padded_text in padded_texts],
        "n_removed": [sum(span.n_words for span in spans) for spans in spans_by_doc],
        "id": rows["id"],
        "removed": spans_by_doc,
    }
    return pa.table(columns, schema)


def _pad_words(words: list[bytes]) -> str:
    """Put one space on either side of each word so only whole words match. Decodes to one character per byte."""
    return b" ".join([b"", *words, b""]).decode("latin-1")


def _build_automata(
    passages: pa.Table, max_bytes: int
) -> Iterator[ahocorasick.Automaton]:
    for chunk in slice_texts(passages["passage"], max_bytes):
        automaton = ahocorasick.Automaton()
        passage_texts = passages["passage"][chunk].cast(pa.binary()).to_pylist()
        for passage, source_id in zip(
            passage_texts, passages["source_id"][chunk].to_pylist()
        ):
            automaton.add_word(
                _pad_words([passage]), (passage.count(b" ") + 1, source_id)
            )
        automaton.make_automaton()
        yield automaton


def _find_occurrences(
    automaton: ahocorasick.Automaton, padded_text: str, doc_id: Any
) -> Iterator[_Span]:
    """Yield a span for each occurrence in ``padded_text`` of a passage from a document with a smaller id."""
    position = words_before = 0
    for end, (n_words, source_id) in automaton.iter(padded_text):
        position, words_before = end, words_before + padded_text.count(
            " ", position, end
        )
        if source_id is not None and (doc_id is None or source_id < doc_id):
            yield _Span(words_before - n_words, n_words, source_id)


def _merge_spans(spans: list[_Span]) -> list[_Span]:
    """Merge overlapping or adjacent spans."""
    merged: list[_Span] = []
    for span in sorted(spans):
        if merged and span.first_word <= merged[-1].first_word + merged[-1].n_words:
            first, n_words, earlier_id = merged.pop()
            span = _Span(
                first,
                max(n_words, span.first_word + span.n_words - first),
                min(earlier_id, span.earlier_id),
            )
        merged.append(span)
    return merged


def _remove_spans(text: bytes, spans: list[_Span]) -> bytes:
    if not spans:
        return text
    word_boundaries = np.flatnonzero(
        np.diff(_IS_WORD_BYTE[np.frombuffer(text, np.uint8)], prepend=False)
    )
    starts = np.append(word_boundaries[::2], len(text))
    offsets = [
        0,
        *(
            starts[word]
            for span in spans
            for word in (span.first_word, span.first_word + span.n_words)
        ),
        None,
    ]
    return b"".join(
        text[start:stop] for start, stop in zip(offsets[::2], offsets[1::2])
    )
