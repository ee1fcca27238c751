"""Test that sums and means match Python's arbitrary-precision integers for any sign, magnitude and row order."""

import math
import random
from datetime import timedelta
from fractions import Fraction
from itertools import permutations

import pytest
from pyspark.sql.functions import col

from tests.builders import day, create_dataframe, trade, write_register
from tidemark import Period, Windows
from tidemark.functions.money import (
    ALL_LIMBS,
    SCALED_DOLLAR,
    ExactSum,
    to_dollars,
    required_limb_count,
    get_limb_columns,
)
from tidemark.operators.activity import as_activity, sum_activity
from tidemark.operators.comparison import compare_windows, explode_comparison_by_day
from tidemark.plans import behaviour, controls, segments

SCHEMA = "holder_id string, trade_date date, amount_usd double"
CANCELLING_AMOUNTS = [
    (1e40, 2e22, -1e40),
    (1e22, 100.0, -5e21, -5e21),
    (-1e300, 1e150, -0.0001, 1e300, -1e150),
]


def ticks(amount: float) -> int:
    """Convert to ticks of 0.0001. Scaling huge amounts by a power of two avoids overflow and preserves rounding."""
    return (
        math.floor(amount * 10_000 + 0.5)
        if abs(amount) < 1e300
        else int(amount * SCALED_DOLLAR) << 64
    )


def reference_mean(amounts, count: int | None = None) -> float | None:
    if not amounts:
        return None
    mean = Fraction(sum(map(ticks, amounts)), count or len(amounts))
    return (
        math.trunc(mean) / 2**64 + float(mean - math.trunc(mean)) / 2**64
    ) / SCALED_DOLLAR


def generate_extreme_amounts(rng: random.Random, largest_exponent: int) -> list[float]:
    """Generate amounts of random magnitude and sign, most paired with an offsetting amount."""
    amounts = [
        rng.uniform(-1, 1) * 10.0 ** rng.randrange(-4, largest_exponent)
        for _ in range(rng.randrange(1, 7))
    ]
    return amounts + [-amount for amount in amounts if rng.random() < 0.6]


@pytest.mark.parametrize(
    "largest_exponent, limb_count",
    [(20, 1), (20, ALL_LIMBS), (45, 2), (308, ALL_LIMBS)],
)
def test_totals_and_means_are_bit_exact(spark, largest_exponent, limb_count):
    rng = random.Random(largest_exponent)
    groups = [generate_extreme_amounts(rng, largest_exponent) for _ in range(400)]
    if limb_count == ALL_LIMBS:
        groups += [
            permutation
            for amounts in CANCELLING_AMOUNTS
            for permutation in permutations(amounts)
        ]

        # Sums exactly halfway between two doubles, and one tick to either side.
        groups += [
            (2.0**300 / 10_000, 2.0**247 / 10_000, delta)
            for delta in (-0.0001, 0.0, 0.0001)
        ]
    rows = [
        (str(i), None, amount) for i, amounts in enumerate(groups) for amount in amounts
    ]
    sums_df = sum_activity(
        as_activity(create_dataframe(spark, SCHEMA, rows).repartition(5), limb_count),
        ["holder_id"],
    )
    total = ExactSum.held_in(sums_df)
    actual = sums_df.select(
        "holder_id",
        to_dollars(total.scaled()),
        to_dollars(total.mean(col("valued_count"))),
    )
    expected = {
        (str(i), reference_mean(amounts, 1), reference_mean(amounts))
        for i, amounts in enumerate(groups)
    }
    assert set(map(tuple, actual.collect())) == expected


def test_rolling_means_are_exact_with_cancelling_amounts(spark):
    rng = random.Random(0)
    windows = Windows(1, 2)
    period = Period(day("2016-01-01"), day("2016-08-31"))
    groups = [
        generate_extreme_amounts(rng, 120) + generate_extreme_amounts(rng, 5)
        for _ in range(30)
    ]
    rows = [
        (
            str(i),
            period.first
            + timedelta(days=rng.randrange(220 if abs(amount) < 1e5 else 50)),
            amount,
        )
        for i, amounts in enumerate(groups)
        for amount in amounts
    ]
    expected = set()
    for holder in {row[0] for row in rows}:
        for as_of in (single_day.last for single_day in period.single_days()):
            holder_trades, lookback = [
                row[1:] for row in rows if row[0] == holder
            ], windows.lookback(as_of)
            if trigger_amounts := [
                amount
                for trade_date, amount in holder_trades
                if lookback.last < trade_date <= as_of
            ]:
                lookback_amounts = [
                    amount
                    for trade_date, amount in holder_trades
                    if lookback.first <= trade_date <= lookback.last
                ]
                expected.add(
                    (
                        holder,
                        as_of,
                        reference_mean(trigger_amounts),
                        reference_mean(lookback_amounts),
                    )
                )

    spans = compare_windows(
        as_activity(create_dataframe(spark, SCHEMA, rows)),
        ["holder_id"],
        period,
        windows,
        0.0,
    )
    actual = explode_comparison_by_day(spans).select(
        "holder_id", "as_of", "trigger_avg", "lookback_avg"
    )
    assert set(map(tuple, actual.collect())) == expected


def test_reports_preserve_small_amounts_when_large_amounts_cancel(spark, tmp_path):
    ledger = [
        trade(trade_date, amount, holder_id=str(i))
        for i, amounts in enumerate(CANCELLING_AMOUNTS[:2])
        for amount in amounts
        for trade_date in ("2016-06-01", "2017-01-10")
    ]

    # This transfer's units, price and FX rate are not extreme individually, but their product is.
    ledger.append(trade(txn_type="05", holder_id="2", units_confirmed=2.0**60))
    movements = [("02", 1e40), ("02", 100.0), ("03", 1e40)]
    ledger += [
        trade("2015-11-03", txn_type=txn_type, units_confirmed=units)
        for txn_type, units in movements
    ]
    ledger += [
        trade("2015-11-02", units_confirmed=100.0),
        trade("2015-11-04", txn_type="03", units_confirmed=160.0),
    ]
    data_dir = write_register(
        tmp_path,
        ledger=ledger,
        holders=[(holder, None) for holder in "012"],
        funds=[("F", "AAA", 1)],
        fund_prices=[("F", day("2017-01-10"), 2.0**60)],
        fx_rates=[("AAA", "USD", day("2017-01-10"), 2.0**60)],
    )
    totals = segments.holder_profiles(spark, data_dir).select(
        "holder_id", "total_amount"
    )
    assert dict(totals.collect()) == {"0": 2e22, "1": 100.0, "2": 2.0**180}
    means = behaviour.range_aggregate(spark, data_dir).select("holder_id", "avg_amount")
    assert dict(means.collect()) == {"0": reference_mean([2e22], 3), "1": 25.0}
    redeemed = controls.quick_redemptions(spark, data_dir).select(
        "purchase_date", "redeemed_units"
    )
    assert dict(redeemed.collect()) == {
        day("2015-11-02"): 60.0,
        day("2015-11-03"): reference_mean([1e40]),
    }


def test_realistic_amounts_use_one_limb_and_too_few_limbs_raise_overflow(spark):
    assert [
        required_limb_count(amount) for amount in (0.0, 1e20, 1e22, 1.79e308, math.inf)
    ] == [1, 1, 2, ALL_LIMBS, ALL_LIMBS]
    assert get_limb_columns(
        as_activity(
            create_dataframe(spark, SCHEMA, [("a", None, -9e15), ("a", None, math.inf)])
        )
    ) == ["total_0"]
    with pytest.raises(Exception, match="OVERFLOW|OUT_OF_RANGE"):
        as_activity(
            create_dataframe(spark, SCHEMA, [("a", None, 1e40)]), limb_count=1
        ).collect()
