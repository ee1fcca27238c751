"""N-gram language model scoring with deleted interpolation (Jelinek and Mercer 1980).

A token's probability is a weighted sum of a uniform estimate and the maximum-likelihood estimates of every order.
Weights are bucketed by the longest context seen in training and by the log2 of that context's count.

The weights are learned from leave-one-out counts: each training document's tokens are estimated from all other
documents, and expectation-maximisation then finds the weights that maximise the held-out likelihood.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import struct
from pyspark.sql.types import StructType

from tidemark.llm.arrays import (
    argsort_hashes,
    lengths_to_offsets,
    parent_indices,
    run_lengths,
    run_starts,
    segment_sums,
)
from tidemark.llm.corpus_counts import DocumentBlock, Corpus, PartitionConfig
from tidemark.llm.runtime import Workspace, store
from tidemark.llm.words import hash_words, ngram_hashes

MAX_ORDER = 4

# Number of log2 buckets for context counts, and for estimates relative to the token's largest estimate.
_LOG2_BUCKETS = 64
_QUANTISATION_STEPS = 16

_SCORES_SCHEMA = "n_tokens bigint, n_known bigint, base_score double, score double, deleted_score double"


@dataclass(frozen=True)
class TrainingTotals:
    """Document count, token count and vocabulary size of the training data."""

    documents: int
    tokens: int
    vocabulary: int


@dataclass(frozen=True)
class ScoringResult:
    """The ``scores`` and learned ``weights[highest order seen, log2 context count, order]``. Order 0 is uniform."""

    scores: DataFrame
    weights: np.ndarray
    totals: TrainingTotals


def score_documents(
    docs: DataFrame,
    trains: Column,
    order: int = 3,
    id_col: str = "doc_id",
    text_col: str = "text",
    layout: PartitionConfig = PartitionConfig(),
) -> ScoringResult:
    """Train an unpruned n-gram model on the rows where ``trains`` is true, then score all rows.

    Tokens are the ASCII-lower-cased words plus an end token; all out-of-vocabulary words count as one word. The
    scores have one row per input row: its id, ``trained``, ``n_tokens``, ``n_known``, ``score`` (the log10 probability
    of the text) and ``base_score`` (the same under a unigram model with add-0.5 smoothing). The model is biased
    towards its training texts, so filter on ``deleted_score``, which excludes the row's own counts.

    Null text is treated as empty and has only the end token. A null ``trains`` is treated as false, and with no
    training rows every score is 0. Duplicate rows are each counted, ids are passed through and other columns are
    ignored. Long texts are scored in full within a single task, and empty input gives no scores.
    """
    if not 1 <= order <= MAX_ORDER:
        raise ValueError(f"order must lie between 1 and {MAX_ORDER}")
    tag = struct(F.col(id_col).alias("id"), trains.eqNullSafe(True).alias("trained"))
    with Workspace() as workspace:
        corpus = Corpus(workspace, docs, tag, F.col(text_col), layout)
        counts = [
            corpus.count(partial(_count_ngrams, length))
            for length in range(1, order + 1)
        ]
        sizes = (
            corpus.documents()
            .filter("tag.trained")
            .agg(F.count("*"), F.sum(F.col("length") + 1))
            .first()
        )
        totals = TrainingTotals(
            sizes[0], sizes[1] or 0, counts[0].agg(F.sum("n_keys")).first()[0] or 0
        )

        sum_cols = ["tokens", *(f"estimate_{length}" for length in range(order + 1))]
        schema = "cell bigint, " + ", ".join(f"{name} double" for name in sum_cols)
        histogram = (
            corpus.map(counts, partial(_build_held_out_histogram, totals), schema)
            .groupBy("cell")
            .sum(*sum_cols)
        )
        cells, n_tokens, *estimates = (
            col.to_numpy()
            for col in workspace.store(histogram, "cells").toArrow().columns
        )
        weights = fit_interpolation_weights(
            cells // _QUANTISATION_STEPS ** (order + 1), n_tokens, np.array(estimates)
        )

        schema = StructType.fromDDL(_SCORES_SCHEMA).add("tag", corpus.tag_type)
        scores = store(
            corpus.map(counts, partial(_score_block, totals, weights), schema), "scores"
        )
    result = scores.select(
        F.col("tag.id").alias(id_col), "tag.trained", *scores.drop("tag").columns
    )
    return ScoringResult(
        result, weights.T.reshape(order + 1, _LOG2_BUCKETS, order + 1), totals
    )


def fit_interpolation_weights(
    buckets: np.ndarray, n_tokens: np.ndarray, estimates: np.ndarray
) -> np.ndarray:
    """Run expectation-maximisation to convergence. Column i of ``estimates`` represents ``n_tokens[i]`` tokens.

    Returns one column of weights per bucket. Orders with an unseen context get zero weight. The rest share a
    pseudocount of one, so no probability is 0 and a bucket with no held-out tokens weights them equally.
    """
    orders = np.arange(len(estimates))
    allowed = orders[:, None] <= np.repeat(orders, _LOG2_BUCKETS)
    weights = prior = allowed / allowed.sum(axis=0)
    log_lik = -np.inf
    while True:
        components = weights[:, buckets] * estimates
        mixture = components.sum(axis=0)
        prev_log_lik = log_lik
        log_lik = n_tokens @ np.log(mixture) + prior[allowed] @ np.log(weights[allowed])
        if log_lik - prev_log_lik <= 1e-9 * max(n_tokens.sum(), 1):
            return weights
        expected = prior + [
            np.bincount(buckets, probs * n_tokens / mixture, prior.shape[1])
            for probs in components
        ]
        weights = expected / expected.sum(axis=0)


class _BlockTokens:
    """The tokens of a block, with an end token appended to each document."""

    def __init__(self, block: DocumentBlock) -> None:
        self.hashes = np.insert(
            block.hashes, np.cumsum(block.lengths), hash_words(pa.array([""]))[0]
        )
        self.lengths = block.lengths + 1
        self.documents = parent_indices(self.lengths).astype(np.int32)
        self.trained = np.repeat(
            block.tags.field("trained").to_numpy(zero_copy_only=False), self.lengths
        )

    def ngrams(self, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the sorted n-gram hashes, their original positions, and a mask of each hash's first occurrence."""
        hashes = ngram_hashes(self.hashes, self.lengths, length)
        positions = argsort_hashes(hashes)
        sorted_hashes = hashes[positions]
        return sorted_hashes, positions, run_starts(sorted_hashes)

    def counts(
        self, length: int, elsewhere: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the training count of the n-gram ending at each token, with and without the token's own document."""
        _, positions, starts = self.ngrams(length)
        runs = run_lengths(starts)
        doc_runs = run_lengths(starts | run_starts(self.documents[positions]))
        counts, in_doc_counts = np.empty((2, len(positions)), np.int64)
        counts[positions] = np.repeat(
            elsewhere + segment_sums(self.trained[positions], runs), runs
        )
        in_doc_counts[positions] = np.repeat(doc_runs, doc_runs)
        return counts, counts - in_doc_counts * self.trained

    def estimates(
        self, counts: Sequence[np.ndarray], totals: TrainingTotals, deleted: bool
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each token's bucket and a matrix of probability estimates with one row per order."""
        doc_starts = lengths_to_offsets(self.lengths)[:-1]
        is_held_out = self.trained[doc_starts] & deleted
        context_counts = np.repeat(
            totals.tokens - is_held_out * self.lengths, self.lengths
        )
        buckets = np.where(context_counts > 0, _LOG2_BUCKETS, 0)
        estimates = np.empty((len(counts) + 1, len(buckets)))
        estimates[0] = 1 / (totals.vocabulary + 1)
        for length, count in enumerate(counts, 1):
            if length > 1:
                context_counts = np.roll(counts[length - 2], 1)
                context_counts[doc_starts] = totals.documents - is_held_out
                np.copyto(
                    buckets,
                    length * _LOG2_BUCKETS + np.frexp(context_counts)[1] - 1,
                    where=context_counts > 0,
                )
            np.divide(count, np.maximum(context_counts, 1), out=estimates[length])
        return buckets, estimates


def _count_ngrams(length: int, block: DocumentBlock) -> tuple[np.ndarray, np.ndarray]:
    tokens = _BlockTokens(block)
    sorted_hashes, positions, starts = tokens.ngrams(length)
    return sorted_hashes[starts], segment_sums(
        tokens.trained[positions], run_lengths(starts)
    )


def _build_held_out_histogram(
    totals: TrainingTotals, block: DocumentBlock, *elsewhere: np.ndarray
) -> pa.Table:
    """Count the block's training tokens by bucket and by the quantised ratios of their held-out estimates.

    The weights depend only on these ratios, and each cell stores their exact sums. The number of possible cells
    depends only on the model order, so the histogram is safe to collect for a corpus of any size.
    """
    tokens = _BlockTokens(block)
    counts = [
        tokens.counts(length, external)[1]
        for length, external in enumerate(elsewhere, 1)
    ]
    buckets, estimates = tokens.estimates(counts, totals, deleted=True)
    cells, estimates = buckets[tokens.trained], estimates.compress(
        tokens.trained, axis=1
    )
    estimates /= estimates.max(axis=0)
    for estimate in estimates:
        cells = (
            cells * _QUANTISATION_STEPS
            + 1
            - np.frexp(np.maximum(estimate, 0.5 ** (_QUANTISATION_STEPS - 1)))[1]
        )

    encoded = pa.array(cells).dictionary_encode()
    indices = encoded.indices.to_numpy().astype(np.int64)
    sums = {
        f"estimate_{length}": np.bincount(indices, row).astype(float)
        for length, row in enumerate(estimates)
    }
    return pa.table(
        {
            "cell": encoded.dictionary,
            "tokens": np.bincount(indices).astype(float),
            **sums,
        }
    )


def _score_block(
    totals: TrainingTotals,
    weights: np.ndarray,
    block: DocumentBlock,
    *elsewhere: np.ndarray,
) -> pa.Table:
    tokens = _BlockTokens(block)
    counts, held_out_counts = zip(
        *(
            tokens.counts(length, external)
            for length, external in enumerate(elsewhere, 1)
        )
    )

    def log_probability(
        ngram_counts: Sequence[np.ndarray], deleted: bool
    ) -> np.ndarray:
        buckets, estimates = tokens.estimates(ngram_counts, totals, deleted)
        mixture = sum(
            weight[buckets] * estimate for weight, estimate in zip(weights, estimates)
        )
        return segment_sums(np.log10(mixture), tokens.lengths)

    unigram_probs = (counts[0] + 0.5) / (totals.tokens + 0.5 * (totals.vocabulary + 1))
    return pa.table(
        {
            "n_tokens": tokens.lengths,
            "n_known": segment_sums(counts[0] > 0, tokens.lengths),
            "base_score": segment_sums(np.log10(unigram_probs), tokens.lengths),
            "score": log_probability(counts, deleted=False),
            "deleted_score": log_probability(held_out_counts, deleted=True),
            "tag": block.tags,
        }
    )
