"""Document quality rules learned as a decision list.

Sequential covering (Fürnkranz and Widmer 1994, Cohen 1995) grows a conjunction of threshold conditions on two thirds
of the examples, prunes it on the remaining third, removes the examples it covers and repeats. The rules compile to a
single ordered Spark ``CASE`` expression that returns the first rule to reject a document.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from operator import and_

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, struct, when

from tidemark.llm.labelled import sample_labelled_documents
from tidemark.llm.text_statistics import MEASURES, measure_column, text_statistics

Examples = dict[str, np.ndarray]

# An unlucky grow/prune split can yield no valid rule, so stop only after this many consecutive failures.
_MAX_ATTEMPTS = 4

# Candidate conditions are scored with their thresholds perturbed by this fraction.
_THRESHOLD_PERTURBATION = 0.15


@dataclass(frozen=True)
class Condition:
    """A threshold predicate: ``measure > threshold`` if ``above`` is true, otherwise ``measure <= threshold``."""

    measure: str
    above: bool
    threshold: float

    def holds[T: (np.ndarray, Column)](self, value: T) -> T:
        return value > self.threshold if self.above else value <= self.threshold

    def __str__(self) -> str:
        return f"{self.measure} {'>' if self.above else '<='} {self.threshold:.4g}"


Rule = tuple[Condition, ...]


@dataclass(frozen=True)
class BaseRules:
    """Fixed rules applied before the learned ones."""

    min_words: int = 50
    max_repeat_percent: int = 50

    def reason(self, statistics: Column) -> Column:
        n_words = statistics["n_words"]
        is_repetitive = (
            100 * statistics["n_repeat_words"] > self.max_repeat_percent * n_words
        )
        return when(n_words < self.min_words, "too short").when(
            is_repetitive, "too repetitive"
        )


@dataclass(frozen=True)
class DecisionList:
    """An ordered list of rejection rules. Documents that match no rule are kept."""

    rules: tuple[Rule, ...] = ()
    base: BaseRules = BaseRules()

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        base: BaseRules = BaseRules(),
        max_examples: int = 20_000,
        min_precision: float = 0.8,
        min_support: int = 2,
        seed: int = 0,
        id_col: str = "doc_id",
        text_col: str = "text",
        label_col: str = "quality",
    ) -> DecisionList:
        """Learn rules that reject label 0 from a seeded sample of at most ``max_examples`` labelled documents.

        Examples rejected by the base rules are excluded. A rule must cover at least ``min_support`` bad documents
        with a precision of at least ``min_precision``. No rules are learned unless both labels are present.
        """
        sample = sample_labelled_documents(
            docs.select(id_col, text_col), labels, max_examples, seed, id_col, label_col
        )
        stats_df = sample.withColumn(
            "counts", text_statistics(docs.sparkSession, col("row")[text_col])
        )
        measures = [
            measure_column(col("counts"), name).alias(name) for name in MEASURES
        ]
        table = (
            stats_df.filter(base.reason(col("counts")).isNull())
            .select("draw", "label", *measures)
            .toArrow()
        )
        table = table.sort_by("draw")

        examples = {name: table[name].to_numpy() for name in MEASURES}
        return cls(
            learn_rules(
                examples,
                table["label"].to_numpy() == 0,
                min_precision,
                min_support,
                seed,
            ),
            base,
        )

    def reason(self, statistics: Column) -> Column:
        """Return a description of the first rule that rejects a text with these statistics, or null if none does."""
        case_expr = self.base.reason(statistics)
        for rule in self.rules:
            predicates = (
                condition.holds(measure_column(statistics, condition.measure))
                for condition in rule
            )
            case_expr = case_expr.when(
                reduce(and_, predicates), " and ".join(map(str, rule))
            )
        return case_expr

    def judge(
        self, docs: DataFrame, id_col: str = "doc_id", text_col: str = "text"
    ) -> DataFrame:
        """Return the id, text statistics, ``base_failed``, ``kept`` and rejection ``reason`` for each input row.

        Null text counts as zero words. Rows are evaluated independently, so null or duplicate ids have no effect.
        Other columns are ignored, and empty input returns an empty result.
        """
        counts = col("counts")
        stats_df = docs.select(
            col(id_col).alias("id"),
            text_statistics(docs.sparkSession, text_col).alias("counts"),
        )
        return stats_df.select(
            col("id").alias(id_col),
            "counts.*",
            self.base.reason(counts).isNotNull().alias("base_failed"),
            self.reason(counts).isNull().alias("kept"),
            self.reason(counts).alias("reason"),
        )

    def keep(self, docs: DataFrame, text_col: str = "text") -> DataFrame:
        """Filter out rejected rows. All input columns are preserved unchanged, regardless of their names."""
        stats_df = docs.select(
            struct("*").alias("row"),
            text_statistics(docs.sparkSession, text_col).alias("counts"),
        )
        return stats_df.filter(self.reason(col("counts")).isNull()).select("row.*")


def learn_rules(
    examples: Examples,
    is_bad: np.ndarray,
    min_precision: float = 0.8,
    min_support: int = 2,
    seed: int = 0,
) -> tuple[Rule, ...]:
    """Learn rules that cover the bad examples, and return them in the order they were learned."""
    rng = np.random.default_rng(seed)
    rules: list[Rule] = []
    remaining, failures = np.arange(len(is_bad)), 0
    while failures < _MAX_ATTEMPTS and is_bad[remaining].any():
        shuffled = rng.permutation(remaining)
        by_label = shuffled[np.argsort(is_bad[shuffled], kind="stable")]
        is_holdout = np.arange(len(by_label)) % 3 == 2
        rule = _prune_rule(
            _grow_rule(examples, is_bad, by_label[~is_holdout]),
            examples,
            is_bad,
            by_label[is_holdout],
        )

        covered = _covers(rule, examples, remaining)
        is_true_positive = is_bad[remaining[covered]]
        if (
            rule
            and is_true_positive.sum() >= min_support
            and is_true_positive.mean() >= min_precision
        ):
            rules.append(rule)
            remaining, failures = remaining[~covered], 0
        else:
            failures += 1
    return tuple(rules)


def _covers(
    rule: Sequence[Condition], examples: Examples, rows: np.ndarray
) -> np.ndarray:
    return reduce(
        and_,
        (cond.holds(examples[cond.measure][rows]) for cond in rule),
        np.ones(len(rows), bool),
    )


def _grow_rule(examples: Examples, is_bad: np.ndarray, rows: np.ndarray) -> Rule:
    """Greedily add the best-scoring condition until no good example is covered or no condition has positive gain."""
    rule: list[Condition] = []
    while is_bad[rows].any() and not is_bad[rows].all():
        candidates = [
            c
            for name, values in examples.items()
            for c in _find_candidate_conditions(name, values[rows], is_bad[rows])
        ]
        if not candidates:
            break
        _, best = max(candidates, key=lambda candidate: candidate[0])
        rule.append(best)
        rows = rows[_covers([best], examples, rows)]
    return tuple(rule)


def _find_candidate_conditions(
    measure: str, values: np.ndarray, is_bad: np.ndarray
) -> list[tuple[tuple[float, float], Condition]]:
    """Find the threshold with the highest FOIL information gain for each comparison direction.

    Candidates are scored by their worst-case gain under threshold perturbation, then by the relative margin between
    the adjacent values. A measure that barely separates the training examples would reject unseen good documents.
    """
    distinct = np.unique(values)
    good = np.sort(values[~is_bad])
    bad = np.sort(values[is_bad])
    low, high = distinct[:-1], distinct[1:]
    thresholds = np.minimum((low + high) / 2, np.nextafter(high, low))

    def compute_gains(cutoffs: np.ndarray, above: bool) -> np.ndarray:
        true_pos, false_pos = (
            abs(above * len(arr) - np.searchsorted(arr, cutoffs, "right"))
            for arr in (bad, good)
        )
        return true_pos * np.log2(
            np.maximum(true_pos, 1)
            / np.maximum(true_pos + false_pos, 1)
            / (len(bad) / len(values))
        )

    candidates = []
    for above in (False, True):
        if (gains := compute_gains(thresholds, above)).max(initial=0) > 0:
            best = gains.argmax()
            perturbed_gain = compute_gains(
                thresholds[best]
                * np.array([1 - _THRESHOLD_PERTURBATION, 1 + _THRESHOLD_PERTURBATION]),
                above,
            ).min()
            margin = (high[best] - low[best]) / (abs(high[best]) + abs(low[best]))
            candidates.append(
                (
                    (perturbed_gain, margin),
                    Condition(measure, above, float(thresholds[best])),
                )
            )
    return candidates


def _prune_rule(
    rule: Rule, examples: Examples, is_bad: np.ndarray, rows: np.ndarray
) -> Rule:
    """Return the rule prefix with the highest Laplace-smoothed precision on held-out examples."""

    def smoothed_precision(prefix: Rule) -> float:
        is_true_positive = is_bad[rows[_covers(prefix, examples, rows)]]
        return (is_true_positive.sum() + 1) / (len(is_true_positive) + 2)

    return max(
        (rule[:length] for length in range(1, len(rule) + 1)),
        key=smoothed_precision,
        default=(),
    )
