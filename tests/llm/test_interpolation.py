"""Tests for interpolated n-gram language model scores against a per-token reference implementation."""

import math
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, pmod

from tests.comparing import assert_same_rows
from tests.llm.corpora import documents, make_edge_case_documents, split_words
from tidemark.llm.corpus_counts import PartitionConfig
from tidemark.llm.interpolation import fit_interpolation_weights, score_documents

START, END = object(), object()


def generate_markov_text(rng: random.Random) -> str:
    """Generate synthetic text from a noisy second-order Markov chain."""
    words = [0, 0]
    for _ in range(rng.randrange(40)):
        words.append(
            (words[-1] * 3 + words[-2] + 1) % 12
            if rng.random() < 0.7
            else int(60 ** rng.random())
        )
    return " ".join(f"W{word}" for word in words[2:])


def extract_ngrams(text):
    tokens = [START, START, *split_words(text, lower=True), END]
    return [
        [tuple(tokens[i - context_len : i + 1]) for context_len in range(3)]
        for i in range(2, len(tokens))
    ]


def count(texts):
    ngram_counts = Counter(
        ngram for text in texts for ngrams in extract_ngrams(text) for ngram in ngrams
    )
    return ngram_counts, Counter(ngram[:-1] for ngram in ngram_counts.elements())


def estimates(ngrams, counts, vocab_size, deleted=(Counter(), Counter())):
    bucket, probs = (0, 0), [1 / (vocab_size + 1)]
    for order, ngram in enumerate(ngrams, 1):
        ngram_count = counts[0][ngram] - deleted[0][ngram]
        context_count = counts[1][ngram[:-1]] - deleted[1][ngram[:-1]]
        probs.append(ngram_count / context_count if context_count else 0)
        if context_count:
            bucket = (order, context_count.bit_length() - 1 if order > 1 else 0)
    return bucket, probs


def is_training_doc(doc_id):
    return doc_id is not None and doc_id % 4 != 1


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(1)
    return [(doc_id, generate_markov_text(rng)) for doc_id in range(400)] + [
        r for r in make_edge_case_documents() if len(r[1] or "") < 999
    ]


@pytest.fixture(scope="module")
def scored(spark, rows):
    """Score the documents with a layout that forces many blocks and two routing hops between a block and the counts."""
    layout = PartitionConfig(block_bytes=2000, node_keys=1000, fan_out=3)
    return score_documents(
        documents(spark, rows), pmod("doc_id", lit(4)) != 1, layout=layout
    )


def test_scores_match_reference_interpolation(rows, scored):
    counts = count(text for doc_id, text in rows if is_training_doc(doc_id))
    vocab_size = sum(len(ngram) == 1 for ngram in counts[0])
    n_tokens = counts[1][()]
    assert (scored.totals.vocabulary, scored.totals.tokens) == (vocab_size, n_tokens)

    def score(text, deleted):
        token_estimates = [
            estimates(ngrams, counts, vocab_size, count(deleted))
            for ngrams in extract_ngrams(text)
        ]
        return sum(
            math.log10(scored.weights[bucket] @ probs)
            for bucket, probs in token_estimates
        )

    def build_expected_row(doc_id, text):
        freqs = [counts[0][ngrams[0]] for ngrams in extract_ngrams(text)]
        base_score = sum(
            math.log10((freq + 0.5) / (n_tokens + 0.5 * (vocab_size + 1)))
            for freq in freqs
        )
        held_out = [text] if is_training_doc(doc_id) else []
        return (
            doc_id,
            is_training_doc(doc_id),
            len(freqs),
            sum(map(bool, freqs)),
            base_score,
            score(text, []),
            score(text, held_out),
        )

    assert_same_rows(scored.scores, [build_expected_row(*row) for row in rows])


def test_weights_match_likelihood_of_per_token_fit(rows, scored):
    texts = [text for doc_id, text in rows if is_training_doc(doc_id)]
    counts = count(texts)
    probs_by_bucket = defaultdict(list)
    for text in texts:
        doc_counts = count([text])
        for bucket, probs in (
            estimates(ngrams, counts, scored.totals.vocabulary, doc_counts)
            for ngrams in extract_ngrams(text)
        ):
            probs_by_bucket[bucket].append(probs)

    log_likelihood_gap = 0
    for bucket, probs in probs_by_bucket.items():
        probs = np.array(probs)
        reference_weights = np.full(4, 0.25)
        for _ in range(300):
            reference_weights = (
                probs * reference_weights / (probs @ reference_weights)[:, None]
            ).mean(axis=0)
        log_likelihood_gap += (
            np.log(probs @ reference_weights).sum()
            - np.log(probs @ scored.weights[bucket]).sum()
        )
    assert log_likelihood_gap / scored.totals.tokens < 0.002
    assert (
        np.allclose(scored.weights.sum(axis=2), 1) and not scored.weights[2, :, 3].any()
    )


def test_outperforms_unigram_baseline_on_held_out_texts(scored):
    score, base_score = (
        scored.scores.filter("not trained")
        .agg(F.sum("score"), F.sum("base_score"))
        .first()
    )
    assert score > 0.8 * base_score


def test_expectation_maximisation_recovers_a_known_mixture():
    weights = fit_interpolation_weights(
        np.array([64, 64]),
        np.array([30_000.0, 70_000.0]),
        np.array([[1.0, 0.0], [0.0, 1.0]]),
    )
    assert weights[:, 64] == pytest.approx([0.3, 0.7], abs=1e-4)
    assert weights[:, 65].tolist() == [0.5, 0.5] and weights[:, 0].tolist() == [1, 0]


def test_scores_are_zero_without_training_rows(spark):
    scores = score_documents(
        documents(spark, [(1, "a b"), (2, None)]), lit(None).cast("boolean"), order=2
    ).scores
    assert_same_rows(
        scores, [(1, False, 3, 0, 0.0, 0.0, 0.0), (2, False, 1, 0, 0.0, 0.0, 0.0)]
    )
