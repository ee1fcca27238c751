"""Quality classification with a factorisation machine (Rendle 2010) over hashed words, structure and metadata.

Each feature has a weight and a latent vector, and each pair of features in a document adds the dot product of their
vectors to its score. Summing the vectors first makes the cost linear in the number of features:

    sum over i < j of <v_i, v_j> x_i x_j  =  (|sum of v_i x_i|^2 - sum of |v_i x_i|^2) / 2
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, lit, xxhash64

from tidemark.llm.arrays import (
    to_list_array,
    unpack_list_array,
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
    segment_sums,
)
from tidemark.llm.labelled import sample_labelled_documents
from tidemark.llm.runtime import make_text_udf
from tidemark.llm.text_statistics import MEASURES, count_structure, measure_matrix
from tidemark.llm.words import Words, hash_words

# Dense features (structure metrics and document length) come first, followed by hashed words and metadata.
_DENSE_FEATURE_COUNT = len(MEASURES) + 1


@dataclass(frozen=True)
class TrainingConfig:
    """Model and training hyperparameters. ``max_examples`` caps the labelled sample collected to the driver."""

    max_examples: int = 8_000
    buckets: int = 1 << 16
    rank: int = 8
    epochs: int = 3
    min_steps: int = 150
    batch_size: int = 64
    learning_rate: float = 0.3
    penalty: float = 1e-3
    seed: int = 0


@dataclass(frozen=True)
class SparseRows:
    """A sparse matrix with one row per document, stored as concatenated ``features`` and ``values``."""

    features: np.ndarray
    values: np.ndarray
    lengths: np.ndarray

    def take(self, indices: np.ndarray) -> SparseRows:
        entries = concat_ranges(
            lengths_to_offsets(self.lengths)[indices], self.lengths[indices]
        )
        return SparseRows(
            self.features[entries], self.values[entries], self.lengths[indices]
        )


@dataclass
class FactorisationMachine:
    """A second-order factorisation machine. Model size depends only on the feature count and rank."""

    centres: np.ndarray
    scales: np.ndarray
    weights: np.ndarray
    vectors: np.ndarray
    bias: float = 0.0

    @classmethod
    def fit(
        cls,
        rows: SparseRows,
        labels: np.ndarray,
        config: TrainingConfig,
        n_dense: int = 0,
    ) -> FactorisationMachine:
        """Minimise log loss with AdaGrad. The first ``n_dense`` features, present in every row, are standardised."""
        rng = np.random.default_rng(config.seed)
        size = n_dense + config.buckets
        vectors = rng.normal(0, 0.02, (config.rank, size)).astype(np.float32)
        model = cls(
            np.zeros(size, np.float32),
            np.ones(size, np.float32),
            np.zeros(size, np.float32),
            vectors,
        )
        if not len(labels):
            vectors[:] = 0
            return model
        for feature in range(n_dense):
            values = rows.values[rows.features == feature]
            model.centres[feature], model.scales[feature] = (
                values.mean(),
                values.std() + 0.05,
            )

        # A positive initial accumulator limits the step size for rare features, which could otherwise overfit.
        grad_sq_sums = np.full((1 + config.rank, size), 0.1, np.float32)
        bias_grad_sq_sum = 0.1
        n_batches = -(-len(labels) // config.batch_size)
        for _ in range(max(config.epochs, -(-config.min_steps // n_batches))):
            for batch in np.array_split(rng.permutation(len(labels)), n_batches):
                active, gradients, bias_gradient = model._gradients(
                    rows.take(batch), labels[batch], config.penalty
                )
                grad_sq_sums[:, active] += gradients**2
                steps = (
                    config.learning_rate * gradients / np.sqrt(grad_sq_sums[:, active])
                )
                model.weights[active] -= steps[0]
                model.vectors[:, active] -= steps[1:]
                bias_grad_sq_sum += bias_gradient**2
                model.bias -= (
                    config.learning_rate * bias_gradient / bias_grad_sq_sum**0.5
                )
        return model

    def logits(self, rows: SparseRows) -> np.ndarray:
        return self._forward(rows)[0]

    def _forward(
        self, rows: SparseRows
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        values = (rows.values - self.centres[rows.features]) / self.scales[
            rows.features
        ]
        scaled = self.vectors.take(rows.features, axis=1) * values
        summed = segment_sums(scaled, rows.lengths)
        unary_terms = self.weights[rows.features] * values - (scaled**2).sum(axis=0) / 2
        return (
            self.bias
            + segment_sums(unary_terms, rows.lengths)
            + (summed**2).sum(axis=0) / 2,
            values,
            scaled,
            summed,
        )

    def _gradients(
        self, rows: SparseRows, labels: np.ndarray, penalty: float
    ) -> tuple[np.ndarray, np.ndarray, float]:
        """Return the active features, the gradients of their weights and vectors, and the bias gradient."""
        logits, values, scaled, summed = self._forward(rows)
        errors = (_sigmoid(logits) - labels) / len(labels)
        weight_grads = np.repeat(errors, rows.lengths) * values
        entry_grads = [
            weight_grads,
            *(weight_grads * (np.repeat(summed, rows.lengths, axis=1) - scaled)),
        ]

        active, inverse = np.unique(rows.features, return_inverse=True)
        grads = np.array(
            [np.bincount(inverse, entries, len(active)) for entries in entry_grads]
        )
        return (
            active,
            grads
            + penalty * np.vstack([self.weights[active], self.vectors[:, active]]),
            float(errors.sum()),
        )


@dataclass(frozen=True)
class QualityClassifier:
    """Scores documents from their text and ``metadata``, SQL expressions used as categorical features."""

    machine: FactorisationMachine
    metadata: tuple[str, ...] = ()

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        metadata: Sequence[str] = (),
        config: TrainingConfig = TrainingConfig(),
        id_col: str = "doc_id",
        text_col: str = "text",
        label_col: str = "quality",
    ) -> QualityClassifier:
        """Fit on a seeded sample of at most ``config.max_examples`` documents labelled 0 or 1.

        Features are extracted on the executors. If there are no valid labels, every score is 0.5.
        """
        labels_df = labels.select(
            col(id_col).alias("id"), col(label_col).alias("label")
        )
        inputs = _select_inputs(docs, metadata, id_col, text_col)
        sample = sample_labelled_documents(
            inputs, labels_df, config.max_examples, config.seed, "id", "label"
        )
        features_udf = make_text_udf(
            docs.sparkSession,
            partial(_extract_features_as_struct, config.buckets),
            "ids array<int>, values array<float>",
        )
        features_df = sample.select(
            "draw",
            "label",
            features_udf("row.text", "row.categories").alias("features"),
        )
        table = (
            features_df.select("draw", "label", "features.*").toArrow().sort_by("draw")
        )

        features, lengths = unpack_list_array(table["ids"].combine_chunks())
        rows = SparseRows(
            features, unpack_list_array(table["values"].combine_chunks())[0], lengths
        )
        return cls(
            FactorisationMachine.fit(
                rows, table["label"].to_numpy(), config, _DENSE_FEATURE_COUNT
            ),
            tuple(metadata),
        )

    def score(
        self, docs: DataFrame, id_col: str = "doc_id", text_col: str = "text"
    ) -> DataFrame:
        """Return the id, ``score`` (the probability of label 1) and ``predicted`` label of each input row.

        Null text is treated as empty, and null metadata as a separate category. Ids do not affect the score, so
        they may be null or duplicated. Other columns are ignored, and empty input gives an empty result. Long texts
        are not truncated.
        """
        broadcast_model = docs.sparkSession.sparkContext.broadcast(self.machine)

        def predict_proba(texts: pa.Array, categories: pa.Array) -> pa.Array:
            model = broadcast_model.value
            return pa.array(
                _sigmoid(
                    model.logits(
                        _extract_features(
                            len(model.weights) - _DENSE_FEATURE_COUNT, texts, categories
                        )
                    )
                )
            )

        score = make_text_udf(docs.sparkSession, predict_proba, "double")(
            "text", "categories"
        )
        scored = _select_inputs(docs, self.metadata, id_col, text_col).select(
            "id", score.alias("score")
        )
        return scored.select(
            col("id").alias(id_col),
            "score",
            (col("score") >= 0.5).cast("int").alias("predicted"),
        )


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))


def _select_inputs(
    docs: DataFrame, metadata: Sequence[str], id_col: str, text_col: str
) -> DataFrame:
    categories = array(*(xxhash64(lit(expr), F.expr(expr)) for expr in metadata)).cast(
        "array<bigint>"
    )
    return docs.select(
        col(id_col).alias("id"),
        col(text_col).alias("text"),
        categories.alias("categories"),
    )


def _extract_features(
    buckets: int, texts: pa.Array, categories: pa.Array
) -> SparseRows:
    words = Words.of(texts)
    structure = np.column_stack(
        [measure_matrix(count_structure(texts, words)), words.lengths]
    )
    dense = np.log1p(np.sqrt(structure))
    dense_rows, dense_features = np.divmod(np.arange(dense.size), _DENSE_FEATURE_COUNT)

    # Square roots of relative term frequencies have unit L2 norm, regardless of text length.
    vocab_buckets = (
        hash_words(pc.ascii_lower(words.vocabulary)) % np.uint64(buckets)
    ).astype(np.int64)
    keys, counts = np.unique(
        parent_indices(words.lengths) * buckets + vocab_buckets[words.codes],
        return_counts=True,
    )
    word_rows, word_buckets = np.divmod(keys, buckets)
    hashes, n_categories = unpack_list_array(categories)

    rows = np.concatenate([dense_rows, word_rows, parent_indices(n_categories)])
    features = np.concatenate(
        [
            dense_features,
            _DENSE_FEATURE_COUNT + word_buckets,
            _DENSE_FEATURE_COUNT + hashes % buckets,
        ]
    )
    values = np.concatenate(
        [
            dense.ravel(),
            np.sqrt(counts / words.lengths[word_rows]),
            np.ones(len(hashes)),
        ]
    )
    order = np.argsort(rows, kind="stable")
    return SparseRows(
        features[order], values[order].astype(np.float32), np.bincount(rows)
    )


def _extract_features_as_struct(
    buckets: int, texts: pa.Array, categories: pa.Array
) -> pa.Array:
    rows = _extract_features(buckets, texts, categories)
    columns = [
        to_list_array(rows.features.astype(np.int32), rows.lengths),
        to_list_array(rows.values, rows.lengths),
    ]
    return pa.StructArray.from_arrays(columns, ["ids", "values"])
