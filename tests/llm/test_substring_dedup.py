"""Test substring deduplication against a reference implementation that indexes every word n-gram."""

import random
from itertools import groupby

import pytest

from tests.llm.corpora import (
    to_multiset,
    documents,
    make_edge_case_documents,
    generate_text,
    split_words,
)
from tidemark.llm.substring_dedup import SubstringDedup


def reference_substring_dedup(rows, window):
    """Yield each row's document ID, retained words, word count, removed word count and removed spans."""

    def enumerate_ngrams(words):
        return enumerate(zip(*(words[shift:] for shift in range(window))))

    min_doc_ids = {}
    for doc_id, text in sorted(
        (row for row in rows if row[0] is not None), key=lambda row: row[0]
    ):
        for _, ngram in enumerate_ngrams(split_words(text)):
            min_doc_ids.setdefault(ngram, doc_id)
    for doc_id, text in rows:
        words, source_ids = split_words(text), {}
        for start, ngram in enumerate_ngrams(words):
            if ngram in min_doc_ids and (doc_id is None or min_doc_ids[ngram] < doc_id):
                for pos in range(start, start + window):
                    source_ids[pos] = min(
                        source_ids.get(pos, min_doc_ids[ngram]), min_doc_ids[ngram]
                    )
        runs = [
            list(run)
            for is_removed, run in groupby(range(len(words)), source_ids.__contains__)
            if is_removed
        ]
        spans = tuple((run[0], len(run), min(map(source_ids.get, run))) for run in runs)
        retained_words = tuple(
            word for pos, word in enumerate(words) if pos not in source_ids
        )
        yield doc_id, retained_words, len(words), len(source_ids), spans


def assert_matches_reference(spark, dedup: SubstringDedup, rows) -> None:
    actual = [
        (doc_id, tuple(split_words(text)), n_words, n_removed, tuple(map(tuple, spans)))
        for doc_id, text, n_words, n_removed, spans in dedup.apply(
            documents(spark, rows)
        ).collect()
    ]
    assert any(row[3] for row in actual) and to_multiset(actual) == to_multiset(
        reference_substring_dedup(rows, dedup.window)
    )


def generate_overlapping_documents(
    rng: random.Random, count: int
) -> list[tuple[int, str]]:
    """Generate documents that mix new text with excerpts of earlier documents, and assign random IDs."""
    texts = [generate_text(rng, 700)]
    for _ in range(count):
        fragments = []
        for _ in range(rng.randrange(1, 5)):
            words = split_words(rng.choice(texts))
            start = rng.randrange(len(words) + 1)
            fragments += [
                generate_text(rng, rng.randrange(20)),
                " \t".join(words[start:][: rng.choice([12, 13, 14, 60, 400])]),
            ]
        texts.append(" ".join(fragments))
    return list(zip(rng.sample(range(-100, 5000), len(texts)), texts))


@pytest.mark.parametrize(
    "dedup", [SubstringDedup(), SubstringDedup(block_bytes=3000, automaton_bytes=500)]
)
def test_removed_spans_match_reference(spark, dedup):
    assert_matches_reference(
        spark, dedup, generate_overlapping_documents(random.Random(1), 250)
    )


@pytest.mark.parametrize("window", [2, 8])
def test_finds_overlapping_and_repeated_ngrams(spark, window):
    rng = random.Random(window)
    ids = [*range(80), 5, 5, None, None]
    rows = [
        (
            doc_id,
            " ".join(rng.choices(["a", "aa", "é"], [6, 3, 1], k=rng.randrange(50))),
        )
        for doc_id in ids
    ]
    assert_matches_reference(spark, SubstringDedup(window, block_bytes=400), rows)


def test_handles_edge_cases_heavy_duplication_and_long_duplicates(spark):
    rows, shared = make_edge_case_documents(), generate_text(random.Random(2), 40)
    longest = max((text or "" for _, text in rows), key=len)
    rows += [
        (9500, f"start {longest[:600_000]} middle {longest[700_000:]}"),
        (None, shared),
        (None, "x " * 30),
    ]
    rows += [(doc_id, f"{doc_id} {shared}") for doc_id in range(300)] + [
        (0, shared),
        (7, shared),
    ] * 50
    rows += [(400, "y " * 5000), (401, "y " * 20)]
    rows += [(402, "no\xa0break\x1c \x00 " * 9), (403, "no\xa0break\x1c \x00 " * 7)]
    assert_matches_reference(spark, SubstringDedup(), rows)


def test_preserves_whitespace_in_retained_text(spark):
    rows = [
        (1, "one two three"),
        (2, " A\tb\none  two\nthree\n\nc d\n"),
        (3, "One two three"),
        (4, None),
        (5, " "),
    ]
    deduped_df = (
        SubstringDedup(window=3).apply(documents(spark, rows)).select("doc_id", "text")
    )
    assert to_multiset(deduped_df) == to_multiset(
        [rows[0], (2, " A\tb\nc d\n"), *rows[2:]]
    )
