"""Test holder profiles, quadrant segmentation and outlier trimming, with a focus on exact ties."""

import math
import random
from fractions import Fraction

import pyarrow as pa
import pytest

from tests.builders import day, create_dataframe
from tests.comparing import assert_same_rows
from tidemark.functions import limbs
from tidemark.operators.activity import as_activity
from tidemark.operators.segmentation import (
    aggregate_holder_totals,
    profile_holders,
    segment_holders,
)
from tidemark.operators.trimming import segment_against_trimmed_means
from tidemark.sources.schemas import PROFILES_SCHEMA


def create_profiles_df(spark, totals):
    """Create profiles from (ticks, trades, days) tuples for individual holders with IDs 0, 1, 2 and so on."""
    ticks, trade_counts, trade_days = zip(*totals)
    limb_count = max(abs(total) for total in ticks).bit_length() // limbs.LIMB_BITS + 1
    columns = {
        "holder_id": list(map(str, range(len(totals)))),
        "qual_segment": ["Individual"] * len(totals),
    }
    for limb_index, values in enumerate(
        zip(*(limbs.from_integer(total, limb_count) for total in ticks))
    ):
        columns[f"total_{limb_index}"] = pa.array(values, pa.decimal128(38))
    return profile_holders(
        spark.createDataFrame(
            pa.table(columns | {"trade_count": trade_counts, "trade_days": trade_days})
        )
    )


def reference_segments(totals, trim: bool):
    """Compute each holder's segment with exact fractions, excluding outliers from the mean if ``trim`` is set."""
    labels = []
    for values in (
        [Fraction(row[metric_index], row[2]) for row in totals]
        for metric_index in (0, 1)
    ):
        sample, inliers = None, values
        while inliers != sample:
            sample, mean = inliers, sum(inliers) / len(inliers)
            variance = sum((value - mean) ** 2 for value in sample) / len(sample)
            inliers = [
                value
                for value in sample
                if not (trim and value > mean and (value - mean) ** 2 > 9 * variance)
            ]
        labels.append(["High" if value >= mean else "Low" for value in values])
    return [
        (str(holder_id), f"{value} Value {volume} Volume")
        for holder_id, (value, volume) in enumerate(zip(*labels))
    ]


def make_totals_near_mean(level: int, sign: int):
    """Build totals where holder 0 averages ``level`` a day and the mean is within 10^-20, in direction ``sign``."""
    primes = [359, 353, 349, 347, 337, 331, 317, 313]
    remainders = [
        sign * pow(math.prod(primes) // days, -1, days) % days for days in primes
    ]
    offset = round(sum(map(Fraction, remainders, primes)))
    other_totals = [
        (level * days + remainder, 10 * days + remainder, days)
        for remainder, days in zip(remainders, primes)
    ]
    return [(level, 10, 1), (level - offset, 10 - offset, 1), *other_totals]


def test_null_amount_trades_are_included_in_trade_and_day_counts(spark):
    first_date = day("2017-01-02")
    second_date = day("2017-01-03")
    valued_df = create_dataframe(
        spark,
        "holder_id string, qual_segment string, trade_date date, amount_usd double",
        [
            ("a", "x", first_date, 100.0),
            ("a", "x", first_date, 300.0),
            ("a", "x", second_date),
            ("b", "x", first_date),
            ("c", None, first_date, 1.0),
        ],
    )
    profiles_df = profile_holders(
        aggregate_holder_totals(as_activity(valued_df), ["holder_id", "qual_segment"])
    )
    assert_same_rows(
        profiles_df.select(*PROFILES_SCHEMA),
        [("a", "x", 400.0, 3, 2, 200.0, 1.5), ("b", "x", 0.0, 1, 1, 0.0, 1.0)],
    )


def test_holder_at_mean_is_high_when_mean_is_not_representable_as_double(spark):
    # 11/7 is the mean of 4/3, 11/7 and 38/21.
    segments_df = segment_holders(
        create_profiles_df(spark, [(4, 4, 3), (11, 11, 7), (38, 38, 21)])
    )
    assert_same_rows(
        segments_df.select("holder_id", "quant_segment"),
        [
            ("0", "Low Value Low Volume"),
            ("1", "High Value High Volume"),
            ("2", "High Value High Volume"),
        ],
    )


@pytest.mark.parametrize(
    "level, side", [(50, 1), (10**19, 1), (10**19, -1), (-(10**60), 1), (10**300, -1)]
)
def test_comparison_with_mean_is_exact_at_any_magnitude(spark, level, side):
    totals = make_totals_near_mean(level, side)
    expected = reference_segments(totals, trim=False)
    assert expected[0][1] == (
        "Low Value Low Volume" if side > 0 else "High Value High Volume"
    )
    assert_same_rows(
        segment_holders(create_profiles_df(spark, totals)).select(
            "holder_id", "quant_segment"
        ),
        expected,
    )


@pytest.mark.parametrize("level", [0, 10**45])
def test_trimming_matches_exact_reference(spark, level):
    rng = random.Random(1)
    days = [rng.randrange(1, 367) for _ in range(80)]
    totals = [
        (
            level * n + int(rng.lognormvariate(9, 1) * n) - 9000,
            int(rng.lognormvariate(1, 1) * n),
            n,
        )
        for n in days
    ]
    trimmed_df = segment_against_trimmed_means(
        create_profiles_df(spark, totals)
    ).select("holder_id", "quant_segment")
    assert reference_segments(totals, trim=True) != reference_segments(
        totals, trim=False
    )
    assert_same_rows(trimmed_df, reference_segments(totals, trim=True))


def test_identical_holders_are_all_high_regardless_of_partitioning(spark):
    profiles_df = create_profiles_df(spark, [(1_000_001, 10, 3)] * 1000).repartition(7)
    assert_same_rows(
        segment_holders(profiles_df).groupBy("quant_segment").count(),
        [("High Value High Volume", 1000)],
    )


def test_trimming_iterates_until_convergence(spark):
    # The first outlier masks the second, which is only detected once the first is removed.
    trimmed_df = segment_against_trimmed_means(
        create_profiles_df(
            spark, [(10**12, 1, 1), (10**7, 1, 1), *[(10**4, 1, 1)] * 30]
        )
    )
    assert_same_rows(
        trimmed_df.groupBy(
            "quant_segment", "amount_cutoff", "amount_trimmed", "count_trimmed"
        ).count(),
        [
            ("High Value High Volume", 1.0, True, False, 2),
            ("High Value High Volume", 1.0, False, False, 30),
        ],
    )


def test_holder_at_exactly_three_standard_deviations_is_not_trimmed(spark):
    trimmed_df = segment_against_trimmed_means(
        create_profiles_df(spark, [(70_001, 5, 3), *[(10_001, 4, 3)] * 9])
    )
    assert trimmed_df.filter("amount_trimmed OR count_trimmed").isEmpty()
