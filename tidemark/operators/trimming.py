"""Peer means with iterative outlier trimming, so extreme accounts do not push nearly every holder into "Low"."""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Mapping
from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    concat,
    explode,
    expr,
    inline,
    lit,
    struct,
    transform,
    when,
)

from tidemark.functions import limbs
from tidemark.operators.peers import (
    COHORT_KEYS,
    MEASURES,
    PeerMeans,
    flag_totals_at_or_above,
    measure_columns,
)
from tidemark.operators.segmentation import segment_holders


@dataclass(frozen=True)
class _DispersionStats:
    """Count, mean and variance of the daily averages that remain after trimming, for one segment and measure."""

    holders: Fraction
    mean: Fraction
    variance: Fraction

    def largest_total(self, days: int, deviations: float) -> int:
        """Return the largest integer total over ``days`` at most ``deviations`` standard deviations above the mean."""
        mean_total = self.mean * days
        squared_margin = self.variance * (Fraction(deviations) * days) ** 2
        scaled_margin = math.isqrt(
            math.floor(squared_margin * mean_total.denominator**2)
        )
        return (mean_total.numerator + scaled_margin) // mean_total.denominator


def segment_against_trimmed_means(
    profiles: DataFrame, deviations: float = 3.0
) -> DataFrame:
    """Segment all holders against peer means, iteratively trimming high outliers from the means until convergence.

    Only the upper tail is trimmed, so one threshold per cohort and measure identifies the remaining holders. Each
    iteration is therefore one scan of ``profiles``, which should be materialized, aggregated to a few sums per cohort.
    All comparisons use exact arithmetic.
    """
    cohorts = [
        tuple(cohort) for cohort in profiles.select(*COHORT_KEYS).distinct().collect()
    ]
    stats_history: list[Mapping[tuple[str, str], _DispersionStats]] = []

    def get_trim_threshold(segment: str, measure: str, days: int) -> int:
        return 1 + min(
            iteration_stats[segment, measure].largest_total(days, deviations)
            for iteration_stats in stats_history
        )

    flagged = profiles.withColumns(
        {f"{measure}_trimmed": lit(False) for measure in MEASURES}
    )
    while (current_stats := _compute_dispersion_stats(flagged)) not in stats_history:
        stats_history.append(current_stats)
        flagged = flag_totals_at_or_above(
            profiles, cohorts, get_trim_threshold, "{}_trimmed"
        )

    return segment_holders(
        flagged,
        PeerMeans(cohorts, {key: stats.mean for key, stats in current_stats.items()}),
    ).select(
        "holder_id",
        "qual_segment",
        "quant_segment",
        *[col(f"mean_{measure}").alias(f"{measure}_cutoff") for measure in MEASURES],
        *[f"{measure}_trimmed" for measure in MEASURES],
    )


def _compute_dispersion_stats(
    flagged: DataFrame,
) -> dict[tuple[str, str], _DispersionStats]:
    """Compute the exact count, mean and variance per segment and measure, excluding trimmed values.

    Expanding (1 + total)^2 digit by digit yields the count, twice the sum and the sum of squares in one aggregation.
    """

    def build_terms(column_names: list[str]) -> Column:
        constant_term = struct(
            lit(0).alias("place"), lit(1).alias("digit"), lit(0).alias("degree")
        )
        digits = limbs.to_digits([col(name) for name in column_names])
        return concat(
            array(constant_term),
            transform(digits, lambda term: term.withField("degree", lit(1))),
        )

    measures = [
        struct(
            lit(measure).alias("measure"),
            when(~col(f"{measure}_trimmed"), build_terms(column_names)).alias("terms"),
        )
        for measure, column_names in measure_columns(flagged).items()
    ]
    term_pairs = flagged.select(*COHORT_KEYS, inline(array(*measures)))
    term_pairs = term_pairs.withColumn("a", explode("terms")).withColumn(
        "b", explode("terms")
    )
    grouped_pairs = term_pairs.groupBy(
        *COHORT_KEYS, "measure", expr("a.degree + b.degree"), expr("a.place + b.place")
    )

    sums = defaultdict(lambda: [Fraction(0)] * 3)
    for segment, days, measure, degree, place, total in grouped_pairs.agg(
        expr("sum(a.digit * b.digit)")
    ).collect():
        sums[segment, measure][degree] += Fraction(
            int(total) << limbs.DIGIT_BITS * place, days**degree
        )
    return {
        key: _DispersionStats(
            count,
            twice_sum / (2 * count),
            sum_squares / count - (twice_sum / (2 * count)) ** 2,
        )
        for key, (count, twice_sum, sum_squares) in sums.items()
    }
