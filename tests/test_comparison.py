"""Test the event-based window comparison against a brute-force calculation per as-of date using exact fractions."""

import math
import random
import re
from datetime import date, timedelta
from fractions import Fraction

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import col

from tests.builders import day, create_dataframe
from tests.comparing import assert_same_rows, get_query_plan
from tidemark.operators.activity import (
    aggregate_date_range,
    as_activity,
    mean_amount,
    peak_amount,
)
from tidemark.operators.comparison import (
    MEASURE_COLUMNS,
    compare_windows,
    explode_comparison_by_day,
)
from tidemark.operators.thresholds import observed_increases
from tidemark.settings import Period, Windows, shift_months

SCHEMA = "holder_id string, trade_date date, amount_usd double, known_on date"
NO_HISTORY = 1e6


def generate_trades(seed: int) -> list[tuple]:
    """Generate groups of 1 to 250 trades clustered around month ends, including late-arriving trades."""
    rng = random.Random(seed)
    trades = []
    for group, size in enumerate([1, 2, 3, 5, 8, 13, 40, 250] * 2):
        for _ in range(size):
            trade_date = shift_months(date(2015, 1, 1), rng.randrange(30)) + timedelta(
                days=rng.choice([-4, -3, -2, -1, 0, 1, 9])
            )
            amount = rng.choice(
                [None, 0.0, -40.0, 10.1, 10.1, 30.3, round(rng.uniform(-50, 5000), 2)]
            )
            known_on = rng.choice(
                [
                    None,
                    trade_date,
                    trade_date
                    + timedelta(days=rng.choice([-2, 1, 15, 30, 31, 90, 370, 396])),
                ]
            )
            trades.append((str(group), trade_date, amount, known_on))
    return [*trades, (None, date(2016, 3, 1), 1.0, None)]


def brute_force_comparison(
    trades, period: Period, windows: Windows, hide_late: bool
) -> list[tuple]:
    def compute_increase(trigger, lookback) -> float:
        if not lookback:
            return NO_HISTORY if trigger and trigger > 0 else 0.0
        return (
            float(trigger / lookback)
            if trigger is not None and trigger > lookback
            else 0.0
        )

    def extract_amounts(rows) -> list[Fraction]:
        return [
            Fraction(math.floor(row[2] * 10_000 + 0.5), 10_000)
            for row in rows
            if row[2] is not None
        ]

    def mean(values):
        return sum(values) / len(values) if values else None

    expected = []
    for group in {row[0] for row in trades} - {None}:
        group_rows = [row for row in trades if row[0] == group]
        for as_of in (
            period.first + timedelta(days=offset) for offset in range(period.day_count)
        ):
            visible_rows = [
                row
                for row in group_rows
                if not (hide_late and row[3] and row[3] > as_of)
            ]
            lookback = windows.lookback(as_of)
            trigger_rows = [
                row for row in visible_rows if lookback.last < row[1] <= as_of
            ]
            if trigger_rows:
                lookback_amounts = extract_amounts(
                    row
                    for row in visible_rows
                    if lookback.first <= row[1] <= lookback.last
                )
                as_of_amounts = extract_amounts(
                    row for row in trigger_rows if row[1] == as_of
                )
                measures = [
                    mean(extract_amounts(trigger_rows)),
                    max(as_of_amounts, default=None),
                    mean(lookback_amounts),
                    max(lookback_amounts, default=None),
                ]
                float_measures = [
                    None if measure is None else float(measure) for measure in measures
                ]
                expected.append(
                    (
                        group,
                        as_of,
                        *float_measures,
                        compute_increase(*measures[0::2]),
                        compute_increase(*measures[1::2]),
                    )
                )
    return expected


def check(spark, seed: int, period: Period, windows: Windows, hide_late: bool) -> None:
    trades = generate_trades(seed)
    activity = as_activity(create_dataframe(spark, SCHEMA, trades))
    spans_df = compare_windows(
        activity,
        ["holder_id"],
        period,
        windows,
        NO_HISTORY,
        col("known_on") if hide_late else None,
    )
    daily_df = explode_comparison_by_day(spans_df).select(
        "holder_id", "as_of", *MEASURE_COLUMNS
    )
    assert_same_rows(
        daily_df, brute_force_comparison(trades, period, windows, hide_late)
    )


@pytest.mark.parametrize("hide_late", [False, True])
@pytest.mark.parametrize("windows", [Windows(1, 12), Windows(1, 6), Windows(3, 6)])
def test_matches_brute_force_across_leap_and_non_leap_february(
    spark, windows, hide_late
):
    check(spark, 0, Period(day("2016-01-20"), day("2017-04-05")), windows, hide_late)


@given(
    seed=st.integers(1, 1000),
    last=st.dates(date(2015, 6, 1), date(2017, 6, 30)),
    day_count=st.sampled_from([1, 32, 70]),
    windows=st.builds(Windows, st.integers(1, 3), st.integers(1, 13)),
    hide_late=st.booleans(),
)
def test_matches_brute_force_for_short_periods_and_arbitrary_windows(
    spark, seed, last, day_count, windows, hide_late
):
    check(spark, seed, Period.days_ending(last, day_count), windows, hide_late)


@pytest.mark.parametrize("since", ["2016-01-31", "2016-02-01"])
def test_since_excludes_earlier_trades_with_or_without_lookback_expiry(spark, since):
    trades = generate_trades(4)
    period = Period(day("2016-12-01"), day("2017-03-01"))
    activity = as_activity(create_dataframe(spark, SCHEMA, trades))
    spans_df = compare_windows(
        activity,
        ["holder_id"],
        period,
        Windows(),
        NO_HISTORY,
        since=day(since) + timedelta(days=1),
    )
    expected = brute_force_comparison(
        [row for row in trades if row[1] > day(since)],
        period,
        Windows(),
        hide_late=False,
    )
    assert_same_rows(
        explode_comparison_by_day(spans_df).select(
            "holder_id", "as_of", *MEASURE_COLUMNS
        ),
        expected,
    )


def test_decreasing_peaks_are_computed_with_only_running_window_frames(spark):
    trades = [
        ("a", day("2015-06-01") + timedelta(days=offset), 900.0 - offset, None)
        for offset in range(500)
    ]
    period = Period(day("2015-07-15"), day("2016-10-31"))
    windows = Windows(1, 3)
    spans_df = compare_windows(
        as_activity(create_dataframe(spark, SCHEMA, trades)),
        ["holder_id"],
        period,
        windows,
        NO_HISTORY,
    )
    daily_df = explode_comparison_by_day(spans_df).select(
        "holder_id", "as_of", *MEASURE_COLUMNS
    )
    assert_same_rows(
        daily_df, brute_force_comparison(trades, period, windows, hide_late=False)
    )

    # Spark recomputes any other kind of window frame for each row. The (1, 1) frame looks up the next event's date.
    assert set(
        re.findall(r"specifiedwindowframe\(\w+, ([\w-]+)", get_query_plan(spans_df))
    ) == {"unboundedpreceding", "1"}


def test_single_day_matches_direct_lookback_aggregation(spark):
    activity = as_activity(create_dataframe(spark, SCHEMA, generate_trades(3)))
    as_of = day("2017-03-31")
    spans_df = compare_windows(
        activity, ["holder_id"], Period(as_of, as_of), Windows(), NO_HISTORY
    )
    lookback_df = aggregate_date_range(
        activity,
        Windows().lookback(as_of),
        ["holder_id"],
        mean_amount(activity),
        peak_amount(),
    )
    expected_df = spans_df.select("holder_id").join(lookback_df, "holder_id", "left")
    assert_same_rows(
        spans_df.select("holder_id", "lookback_avg", "lookback_peak"), expected_df
    )


def test_constant_amounts_produce_no_increase(spark):
    year = Period.year_ending(day("2016-12-31"))
    trades = [
        ("saver", year.first + timedelta(days=offset), 0.1)
        for offset in range(0, 366, 3)
        for _ in range(offset % 4)
    ]
    assert observed_increases(
        as_activity(create_dataframe(spark, SCHEMA, trades)),
        year,
        Windows(),
        ["holder_id"],
    ).isEmpty()


def test_deduplicates_identical_observations_from_different_trades(spark):
    amounts = {
        "2016-01-05": 10.0,
        "2016-03-01": 20.0,
        "2016-03-05": 0.0,
        "2016-03-09": 40.0,
    }
    activity = as_activity(
        create_dataframe(
            spark,
            SCHEMA,
            [("a", day(trade_date), amount) for trade_date, amount in amounts.items()],
        )
    )
    increases_df = observed_increases(
        activity, Period(day("2016-03-01"), day("2016-03-20")), Windows(), ["holder_id"]
    )
    averages_df = increases_df.filter("metric = 'avg'").select(
        "first_as_of", "last_as_of", "trigger_value", "increase"
    )
    assert_same_rows(averages_df, [(day("2016-03-01"), day("2016-03-20"), 20.0, 2.0)])
