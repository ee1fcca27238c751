"""Tests for reverse BM25 search against a brute-force reference that scores every document for every item."""

import math
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpora import (
    to_multiset,
    documents,
    items,
    make_edge_case_documents,
    generate_text,
)
from tidemark.llm import lexical_search
from tidemark.llm.item_index import TopKDocuments, ItemIndex
from tidemark.llm.lexical_search import Bm25, LexicalSearch

RNG = random.Random(3)
DOCS = [
    (doc_id, generate_text(RNG, RNG.randrange(1, 150), 500))
    for doc_id in RNG.sample(range(-50, 1000), 300)
]
DOCS += [(2000 - i, DOCS[0][1]) for i in range(40)] + [
    (None, DOCS[0][1]),
    (3000, "snake_case x9 X9-x9 {a}"),
]
DOCS += make_edge_case_documents()
ITEMS = [
    (item_id, generate_text(RNG, RNG.randrange(1, 30), 500)) for item_id in range(20)
]
ITEMS += [
    (20, DOCS[0][1]),
    (20, DOCS[0][1]),
    (21, None),
    (22, ""),
    (23, "?!"),
    (24, "unheard"),
    (25, "ONE one two"),
]
ITEMS += [
    (25, "Ärger İ 日本語 break\x85"),
    (None, "case, x9.a"),
    (26, generate_text(RNG, 3000)),
]


def terms(text: str | None) -> list[bytes]:
    return re.findall(
        rb"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", (text or "").encode().lower()
    )


def reference_bm25_search(docs, queries, top_k, k1=12, b=25):
    term_counts = [
        (doc_id, Counter(terms(text))) for doc_id, text in docs if terms(text)
    ]
    lengths = [tf.total() for _, tf in term_counts]
    doc_freqs = Counter(term for _, tf in term_counts for term in tf)
    idf = {
        term: math.floor(1000 * math.log((2 * len(term_counts) + 2) / (2 * df + 1)))
        for term, df in doc_freqs.items()
    }
    norms = [
        100 - b + b * length * len(term_counts) // sum(lengths) for length in lengths
    ]
    for item_id, text in set(queries):
        query_terms = terms(text)
        scores = [
            (
                sum(
                    idf[term] * (10**9 * tf[term] // (1000 * tf[term] + k1 * norm))
                    for term in query_terms
                    if term in tf
                ),
                doc_id,
            )
            for (doc_id, tf), norm in zip(term_counts, norms)
        ]
        top_hits = sorted(scores, key=lambda hit: (-hit[0], hit[1] is None, hit[1]))[
            :top_k
        ]
        yield from (
            (item_id, rank, doc_id, score)
            for rank, (score, doc_id) in enumerate(top_hits, 1)
            if score > 0
        )


def test_rankings_match_brute_force_bm25(spark):
    result = LexicalSearch().search(
        documents(spark, DOCS, partitions=5), items(spark, ITEMS)
    )
    assert result.dtypes == [
        ("item_id", "bigint"),
        ("rank", "int"),
        ("doc_id", "bigint"),
        ("score", "bigint"),
    ]
    assert to_multiset(result) == to_multiset(reference_bm25_search(DOCS, ITEMS, 20))


def test_items_are_split_into_size_bounded_indexes(spark, monkeypatch):
    index_sizes = []

    def spy_item_index(texts):
        index_sizes.append(sum(len(text.encode()) for text in texts.to_pylist()))
        return ItemIndex(texts)

    monkeypatch.setattr(lexical_search, "ItemIndex", spy_item_index)
    monkeypatch.setattr(lexical_search, "_MERGE_TASKS", 2)
    search = LexicalSearch(top=3, formula=Bm25(20, 75), index_bytes=1000)
    result = search.search(
        documents(spark, DOCS, partitions=5), items(spark, ITEMS[:20])
    )
    assert to_multiset(result) == to_multiset(
        reference_bm25_search(DOCS, ITEMS[:20], 3, 20, 75)
    )
    assert len(index_sizes) > 1 and max(index_sizes) <= 1000 + max(
        len(text) for _, text in ITEMS[:20]
    )


@pytest.mark.parametrize(
    "docs, asked",
    [([], ITEMS[:2]), (DOCS[:2], []), ([(1, None), (2, "--")], ITEMS[:2])],
)
def test_result_is_empty_when_either_side_has_no_terms(spark, docs, asked):
    assert LexicalSearch().search(documents(spark, docs), items(spark, asked)).isEmpty()


def test_full_heap_breaks_score_ties_by_smaller_doc_id():
    top_k = TopKDocuments(n_items=1, top=2)
    for doc_id, score in [(None, 5), (9, 5), (8, 5), (1, 4), (-(2**63), 5), (7, 0)]:
        top_k.offer(pa.array([doc_id], pa.int64()), np.array([[score]]))
    assert sorted(top_k) == [(0, -(2**63), 5), (0, 8, 5)]
