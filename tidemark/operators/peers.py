"""Exact peer-group means of holders' daily averages, and exact comparisons against those means.

A daily average is a fraction, and the mean of many has a denominator too large for any Spark numeric type. Holders with
the same number of trading days share a denominator, so Spark sums the totals per *cohort* (qualitative segment and
number of trading days) and only those sums are converted to fractions. There are at most two cohorts per day of the
period, regardless of the number of holders. Comparisons then run in Spark against a per-cohort *cutoff*: the smallest
integer total that satisfies the comparison.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Callable, Collection, Mapping
from dataclasses import dataclass
from fractions import Fraction

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, broadcast, coalesce, col, count, lit, when

from tidemark.functions import limbs
from tidemark.functions.money import TICKS_PER_DOLLAR, get_limb_columns

# Measures used to segment holders: ticks per trading day and trades per trading day.
MEASURES = ("amount", "count")
COHORT_KEYS = ("qual_segment", "trade_days")


def measure_columns(profiles: DataFrame) -> dict[str, list[str]]:
    """Map each measure to the limb columns that store its total."""
    return {"amount": get_limb_columns(profiles), "count": ["trade_count"]}


def flag_totals_at_or_above(
    profiles: DataFrame,
    cohorts: Collection[tuple[str, int]],
    cutoff_fn: Callable[[str, str, int], int],
    name_template: str,
) -> DataFrame:
    """Add a flag per measure for ``total >= cutoff_fn(segment, measure, days)``, named using ``name_template``."""
    cutoff_cols, flag_cols = {}, {}
    for measure, limb_cols in measure_columns(profiles).items():
        cutoffs = [
            limbs.from_integer(cutoff_fn(segment, measure, days), len(limb_cols))
            for segment, days in cohorts
        ]
        for i, name in enumerate(limb_cols):
            cutoff_cols[f"bar_{name}"] = pa.array(
                [cutoff[i] for cutoff in cutoffs], pa.decimal128(38)
            )
        flag_cols[name_template.format(measure)] = ~limbs.is_negative(
            [col(name) - col(f"bar_{name}") for name in limb_cols]
        )

    key_arrays = [
        pa.array([cohort[i] for cohort in cohorts], dtype)
        for i, dtype in enumerate([pa.string(), pa.int64()])
    ]
    cutoffs_df = profiles.sparkSession.createDataFrame(
        pa.table(dict(zip(COHORT_KEYS, key_arrays)) | cutoff_cols)
    )
    return (
        profiles.join(broadcast(cutoffs_df), list(COHORT_KEYS))
        .withColumns(flag_cols)
        .drop(*cutoff_cols)
    )


@dataclass(frozen=True)
class PeerMeans:
    """The ``cohorts`` present in the data and the exact ``means``, keyed by qualitative segment and measure."""

    cohorts: Collection[tuple[str, int]]
    means: Mapping[tuple[str, str], Fraction]

    @classmethod
    def of(cls, profiles: DataFrame) -> PeerMeans:
        """Compute the peer means in a single scan. Each task pre-aggregates its holders to one row per cohort."""
        sum_exprs = [
            array(*map(F.sum, names)).alias(measure)
            for measure, names in measure_columns(profiles).items()
        ]
        cohorts = (
            profiles.groupBy(*COHORT_KEYS)
            .agg(count("*").alias("holders"), *sum_exprs)
            .collect()
        )
        holder_counts, sums = Counter(), Counter()
        for cohort in cohorts:
            holder_counts[cohort.qual_segment] += cohort.holders
            for measure in MEASURES:
                sums[cohort.qual_segment, measure] += Fraction(
                    limbs.to_integer(cohort[measure]), cohort.trade_days
                )
        means = {
            (segment, measure): total / holder_counts[segment]
            for (segment, measure), total in sums.items()
        }
        return cls([cohort[: len(COHORT_KEYS)] for cohort in cohorts], means)

    def judge(self, profiles: DataFrame) -> DataFrame:
        """Add the ``high_amount`` and ``high_count`` flags (at or above the peer mean) and the means as doubles."""

        def get_cutoff(segment: str, measure: str, days: int) -> int:
            return math.ceil(self.means[segment, measure] * days)

        mean_cols = {
            "mean_amount": self._shown("amount", TICKS_PER_DOLLAR),
            "mean_count": self._shown("count", 1),
        }
        return flag_totals_at_or_above(
            profiles, self.cohorts, get_cutoff, "high_{}"
        ).withColumns(mean_cols)

    def _shown(self, measure: str, divisor: int) -> Column:
        cases = [
            when(col("qual_segment") == segment, _nearest_double(mean / divisor))
            for (segment, mean_measure), mean in self.means.items()
            if mean_measure == measure
        ]
        return coalesce(*cases, lit(None).cast("double"))


def _nearest_double(value: Fraction) -> float:
    try:
        return float(value)
    except OverflowError:
        return math.inf if value > 0 else -math.inf
