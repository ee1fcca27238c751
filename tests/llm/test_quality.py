"""Tests for text statistics against a brute-force reference and for both quality models on held-out documents."""

import math
import random
from collections import Counter
from itertools import combinations, islice

import numpy as np
import pyarrow as pa
import pytest
import xxhash

from tests.llm.corpora import (
    CONFLICTING_COLUMNS,
    to_multiset,
    documents,
    generate_labelled_texts,
    create_labels_df,
    make_edge_case_documents,
    split_words,
)
from tidemark.llm import decision_list, factorisation
from tidemark.llm.decision_list import Condition, DecisionList, learn_rules
from tidemark.llm.factorisation import (
    FactorisationMachine,
    QualityClassifier,
    SparseRows,
    TrainingConfig,
)
from tidemark.llm.labelled import sample_labelled_documents
from tidemark.llm.text_statistics import count_structure
from tidemark.llm.words import Words

LABELLED_TEXTS = generate_labelled_texts(600)
SEEN = LABELLED_TEXTS[:400]
UNSEEN = LABELLED_TEXTS[400:]


def reference_counts(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    frequency = Counter(trigrams)
    return {
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": sum(char in "#*$%&|<>" for char in text or ""),
        "n_lines": len(lines),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_distinct_words": len(set(words)),
        "n_doubled_words": sum(a == b for a, b in zip(words, words[1:])),
        "n_repeat_words": len(
            {
                i + k
                for i, trigram in enumerate(trigrams)
                if frequency[trigram] > 1
                for k in range(3)
            }
        ),
    }


@pytest.fixture(scope="module")
def training(spark):
    docs = documents(
        spark, [row[:2] for row in LABELLED_TEXTS] + make_edge_case_documents()
    )
    return docs, create_labels_df(
        spark,
        [(doc_id, label) for doc_id, _, label in SEEN]
        + [(9000, 0), (None, 1), (9001, None)],
    )


@pytest.mark.parametrize("count", [0, 1, 300])
def test_counts_match_brute_force(count):
    rng, fragments = random.Random(count), ["a ", "a ", "B ", "é#", "\n", "\n", "\t"]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(25))) for _ in range(count)]
    texts += [text for _, text in make_edge_case_documents()] if count else [None]
    array = pa.array(texts, pa.string())
    counts = count_structure(array, Words.of(array))
    for i, text in enumerate(texts):
        expected = reference_counts(text)
        assert {name: counts[name][i] for name in expected} == expected


def test_sample_is_bounded_and_excludes_conflicting_or_invalid_labels(spark):
    docs = documents(
        spark, [(1, "b"), (1, "a"), (2, "c"), (3, "d"), (4, "e"), (5, "f"), (None, "g")]
    )
    labels = create_labels_df(
        spark,
        [
            (1, 1),
            (1, 1),
            (2, 0),
            (2, 1),
            (3, 7),
            (4, None),
            (4, 0),
            (None, 1),
            (5, 1),
            (99, 0),
        ],
    )

    def sample(max_rows):
        return to_multiset(
            sample_labelled_documents(
                docs, labels, max_rows, 0, "doc_id", "quality"
            ).select("row.text", "label")
        )

    assert (
        sample(10) == to_multiset([("a", 1), ("e", 0), ("f", 1)])
        and sample(2).total() == 2
    )


def test_sequential_covering_finds_conjunctions_and_prunes_noise():
    rng = np.random.default_rng(0)

    def generate_examples():
        examples = dict(zip("abcd", rng.random((4, 3000))))
        return examples, (examples["a"] > 0.8) | (
            (examples["b"] > 0.6) & (examples["c"] <= 0.3)
        )

    examples, is_bad = generate_examples()
    rules = learn_rules(examples, is_bad ^ (rng.random(3000) < 0.02), min_support=10)
    held_out, expected = generate_examples()
    rejected = np.any(
        [
            np.all([cond.holds(held_out[cond.measure]) for cond in rule], axis=0)
            for rule in rules
        ],
        axis=0,
    )
    assert (rejected == expected).mean() > 0.99 and sum(map(len, rules)) <= 8


def test_first_matching_rule_sets_rejection_reason(spark):
    rules = DecisionList(
        (
            (Condition("digit_share", True, 0.5),),
            (Condition("symbols_per_word", True, 0.5),),
        )
    )
    texts = [
        " ".join(template.format(n) for n in range(1000, 1050))
        for template in ("{}#", "word{}#", "word{}")
    ]
    docs = documents(spark, enumerate([*texts, texts[2][9:], "a b c " * 20]))
    assert [row.reason for row in rules.judge(docs).orderBy("doc_id").collect()] == [
        *(
            "digit_share > 0.5",
            "symbols_per_word > 0.5",
            None,
            "too short",
            "too repetitive",
        )
    ]


def test_learned_rules_classify_held_out_documents(training):
    docs, _ = training
    rules = DecisionList.fit(*training)
    predictions = rules.judge(docs).collect()
    kept_by_id = {row.doc_id: row.kept for row in predictions}
    assert (
        len(predictions) == docs.count()
        and not kept_by_id[9000]
        and not kept_by_id[None]
    )
    assert [kept_by_id[doc_id] for doc_id, _, _ in UNSEEN] == [
        label for _, _, label in UNSEEN
    ]

    filtered_docs = rules.keep(docs)
    assert filtered_docs.columns == docs.columns and set(CONFLICTING_COLUMNS) <= set(
        filtered_docs.first()
    )
    assert to_multiset(filtered_docs.select("doc_id")) == to_multiset(
        (row.doc_id,) for row in predictions if row.kept
    )


def test_candidate_threshold_maximises_gain():
    rng = np.random.default_rng(0)
    for _ in range(50):
        values = rng.integers(12, size=40) / 4
        is_bad = rng.random(40) < 0.2 + values / 5

        def compute_gain(condition: Condition) -> float:
            covered = [
                bad for value, bad in zip(values, is_bad) if condition.holds(value)
            ]
            return (
                sum(covered) * math.log2(np.mean(covered) / is_bad.mean())
                if any(covered)
                else 0
            )

        candidate_gains = {
            cond.above: compute_gain(cond)
            for _, cond in decision_list._find_candidate_conditions("x", values, is_bad)
        }
        for above in (False, True):
            max_gain = max(
                compute_gain(Condition("x", above, threshold)) for threshold in values
            )
            assert candidate_gains.get(above, 0) == pytest.approx(max_gain)


def test_word_and_metadata_features_match_reference_counts():
    texts = [text for _, text in make_edge_case_documents()]
    buckets = 64
    rows = factorisation._extract_features(
        buckets, pa.array(texts), pa.array([[-i] for i in range(len(texts))])
    )
    entries = iter(zip(rows.features - factorisation._DENSE_FEATURE_COUNT, rows.values))
    for i, (text, length) in enumerate(zip(texts, rows.lengths)):
        counts = Counter(
            xxhash.xxh3_64_intdigest(word.encode()) % buckets
            for word in split_words(text, lower=True)
        )
        word_features = [
            (bucket, math.sqrt(count / counts.total()))
            for bucket, count in sorted(counts.items())
        ]
        hashed_features = [entry for entry in islice(entries, length) if entry[0] >= 0]
        assert np.allclose(hashed_features, [*word_features, (-i % buckets, 1)])


def test_linear_time_logits_match_pairwise_sum():
    rng = np.random.default_rng(0)
    model = FactorisationMachine(
        np.zeros(9), np.ones(9), rng.normal(size=9), rng.normal(size=(3, 9)), 0.25
    )
    features = np.array([0, 3, 4, 8, 2])
    values = rng.normal(size=5)
    interactions = sum(
        model.vectors[:, features[i]]
        @ model.vectors[:, features[j]]
        * values[i]
        * values[j]
        for i, j in combinations(range(4), 2)
    )
    expected = [
        0.25 + model.weights[features[:4]] @ values[:4] + interactions,
        0.25,
        0.25 + model.weights[2] * values[4],
    ]
    assert model.logits(
        SparseRows(features, values, np.array([4, 0, 1]))
    ) == pytest.approx(expected)


def test_interaction_terms_learn_xor():
    rows = SparseRows(
        np.tile([0, 2, 0, 3, 1, 2, 1, 3], 50), np.ones(400, np.float32), np.full(200, 2)
    )
    xor_labels = np.tile([0, 1, 1, 0], 50)
    model = FactorisationMachine.fit(rows, xor_labels, TrainingConfig(buckets=4))
    assert ((model.logits(rows) > 0) == xor_labels).all()


def test_classifier_scores_held_out_and_edge_case_documents(training):
    docs, _ = training
    scores = (
        QualityClassifier.fit(*training, metadata=["floor(log2(n_chars))"])
        .score(docs)
        .collect()
    )
    by_id = {row.doc_id: row for row in scores}
    assert len(scores) == docs.count() and all(0 <= row.score <= 1 for row in scores)
    assert (
        np.mean([by_id[doc_id].predicted == label for doc_id, _, label in UNSEEN])
        >= 0.98
    )


def test_empty_labels_produce_no_rules_and_neutral_scores(spark):
    docs = documents(spark, [LABELLED_TEXTS[0][:2], (1, None)])
    empty_labels = create_labels_df(spark, [])
    assert DecisionList.fit(docs, empty_labels).rules == ()
    assert to_multiset(
        QualityClassifier.fit(docs, empty_labels).score(docs)
    ) == to_multiset([(0, 0.5, 1), (1, 0.5, 1)])
