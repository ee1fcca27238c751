"""Test row-level rules against hand-calculated expected values."""

import math
import sys
from decimal import Decimal
from fractions import Fraction

import pytest
from pyspark.sql.functions import col, lit

from tests.builders import day, create_dataframe, trade
from tidemark.functions import limbs, money
from tidemark.functions.dates import (
    lookback_expiry_date,
    earliest_date_months_after,
    lookback_end,
    lookback_start,
    month_key,
)
from tidemark.functions.eligibility import exclusion_reason
from tidemark.functions.valuation import effective_units
from tidemark.operators.eligibility import select_trades
from tidemark.operators.frames import build_date_spine, nullify_non_finite
from tidemark.settings import ALL, CIB, DEFAULTS, Period, Scenario, Windows


def collect_column(df, expression) -> list:
    return [row[0] for row in df.select(expression).collect()]


EXCLUSION_REASON_CASES = [
    ({}, "eligible"),
    ({"trade_date": None, "txn_type": "07"}, "no_date"),
    ({"txn_type": "2"}, "type"),
    ({"txn_type": None}, "type"),
    ({"txn_type": "05"}, "type"),
    ({"txn_subtype": "1"}, "subtype"),
    ({"txn_subtype": "01"}, "eligible"),
    ({"txn_subtype": "4"}, "eligible"),
    ({"txn_type": "03", "txn_subtype": "4"}, "subtype"),
    ({"allotted_flag": "y"}, "not_allotted"),
    ({"allotted_flag": None}, "not_allotted"),
    ({"ref_type": "41"}, "ref_type"),
    ({"ref_type": "re"}, "eligible"),
    ({"remarks": "holder is emigrating"}, "remarks_word"),
    ({"remarks": "x" * 9000 + "\nSidePocket"}, "remarks_word"),
    ({"remarks": "class SP"}, "remarks_sp"),
    ({"remarks": "dispute"}, "remarks_sp_other_case"),
    ({"remarks": "Straßpark ſp dıvıdend"}, "eligible"),
    ({"holder_id": None, "fund_id": None}, "eligible"),
]


def test_assigns_first_exclusion_reason_and_selects_only_eligible_rows(spark):
    rows = [trade(**overrides) for overrides, _ in EXCLUSION_REASON_CASES]
    ledger_df = create_dataframe(spark, "ledger", rows)
    assert collect_column(ledger_df, exclusion_reason(CIB)) == [
        reason for _, reason in EXCLUSION_REASON_CASES
    ]
    eligible_ids = [
        row["txn_id"]
        for row, (_, reason) in zip(rows, EXCLUSION_REASON_CASES)
        if reason == "eligible"
    ]
    assert collect_column(select_trades(ledger_df, CIB), "txn_id") == eligible_ids


def test_all_scenario_includes_transfers_except_subtype_nine(spark):
    ledger_df = create_dataframe(
        spark, "ledger", [trade(txn_type="05"), trade(txn_type="05", txn_subtype="9")]
    )
    assert collect_column(select_trades(ledger_df, ALL), "txn_subtype") == [None]


def test_side_pocket_marker_can_be_case_sensitive(spark):
    ledger_df = create_dataframe(
        spark,
        "ledger",
        [trade(remarks=text) for text in ("dispute", "class SP", "migrated")],
    )
    case_sensitive_scenario = Scenario(
        "exact", CIB.excluded_subtypes, marker_ignores_case=False
    )
    assert collect_column(
        select_trades(ledger_df, case_sensitive_scenario), "remarks"
    ) == ["dispute"]


def test_period_bounds_are_inclusive(spark):
    dates = ["2016-12-31", "2017-01-01", "2017-12-31", "2018-01-01"]
    selected_df = select_trades(
        create_dataframe(spark, "ledger", map(trade, dates)),
        CIB,
        DEFAULTS.segmentation_period,
    )
    assert collect_column(selected_df, "trade_date") == [
        day("2017-01-01"),
        day("2017-12-31"),
    ]


def test_units_fall_back_from_confirmed_to_allotted_to_zero(spark):
    pairs = [(5.0, 7.0), (0.0, 7.0), (math.nan, 7.0), (math.inf, None), (-1.0, None)]
    df = nullify_non_finite(
        create_dataframe(spark, "units_confirmed double, units_allotted double", pairs)
    )
    assert collect_column(df, effective_units()) == [5, 7, 7, 0, 0]


def test_increase(spark):
    cases = {
        (300.0, 100.0): 3,
        (100.0, 100.0): 0,
        (50.0, 100.0): 0,
        (100.0, None): 99,
        (100.0, 0.0): 99,
        (None, 5.0): 0,
        (0.0, -5.0): 0,
        (-5.0, None): 0,
        (-5.0, 0.0): 0,
        (10.0, -5.0): -2,
        (-2.0, -4.0): 0.5,
    }
    df = create_dataframe(spark, "n double, b double", cases)
    assert collect_column(df, money.increase(col("n"), col("b"), 99)) == list(
        cases.values()
    )


def test_amounts_round_to_ticks_with_ties_toward_positive_infinity_and_no_overflow(
    spark,
):
    large_amounts = [2e22, -1e300, sys.float_info.max]
    amounts_df = create_dataframe(
        spark,
        "x double",
        [
            (x,)
            for x in [0.00004, 0.03125, -0.03125, 1e17, *large_amounts, None, math.inf]
        ],
    )
    scaled = money.to_scaled_ticks(col("x"))
    total = money.ExactSum.of(scaled)
    count = scaled.isNotNull().cast("bigint")
    assert collect_column(amounts_df, total.limbs[0])[:4] == [0, 313, -312, 10**21]
    for expression, expected_default in (
        (total.scaled(), 0),
        (total.mean(count), None),
    ):
        *finite_results, null_result, inf_result = collect_column(
            amounts_df, money.to_dollars(expression)
        )
        assert finite_results == pytest.approx(
            [0, 0.0313, -0.0312, 1e17, *large_amounts], rel=sys.float_info.epsilon
        )
        assert null_result == inf_result == expected_default


def test_equal_means_stay_equal_when_totals_exceed_double_precision(spark):
    total, count = 1_234_567_890_123_457, 7
    factors = [1, 3, 11, 1001, 999_983]
    means = [
        limbs.to_double([lit(Decimal(total * factor))], 1.0, lit(count * factor))
        for factor in factors
    ]
    assert set(spark.range(1).select(*means).first()) == {float(Fraction(total, count))}


@pytest.mark.parametrize(
    ("as_of", "first", "last"),
    [
        ("2017-01-31", "2016-01-01", "2016-12-31"),
        ("2016-12-31", "2015-12-01", "2016-11-30"),
        ("2016-02-29", "2015-01-30", "2016-01-29"),
        ("2016-03-31", "2015-03-01", "2016-02-29"),
        ("2017-03-31", "2016-02-29", "2017-02-28"),
    ],
)
def test_lookback_applies_month_end_clamping_to_both_bounds(as_of, first, last):
    assert Windows().lookback(day(as_of)) == Period(day(first), day(last))


@pytest.mark.parametrize("windows", [Windows(1, 12), Windows(3, 6), Windows(1, 1)])
def test_window_columns_match_python_lookback_for_every_date(spark, windows):
    dates_df = build_date_spine(
        spark, Period(day("2015-01-01"), day("2018-12-31")), "d"
    )
    date_col = col("d")
    rows = dates_df.select(
        date_col,
        lookback_start(date_col, windows),
        lookback_end(date_col, windows),
        earliest_date_months_after(date_col, windows.trigger_months),
        lookback_expiry_date(date_col, windows),
    ).collect()
    lookbacks = {row[0]: windows.lookback(row[0]) for row in rows}
    for row_date, start_date, end_date, entry_date, expiry_date in rows[:900]:
        assert Period(start_date, end_date) == lookbacks[row_date]
        assert entry_date == next(
            as_of for as_of, lookback in lookbacks.items() if lookback.last >= row_date
        )
        assert expiry_date == next(
            as_of for as_of, lookback in lookbacks.items() if lookback.first > row_date
        )


def test_month_key_formats_dates_and_nulls(spark):
    assert collect_column(
        create_dataframe(spark, "d date", [(day("2017-03-09"),), (None,)]),
        month_key("d"),
    ) == ["2017-03", "none"]


def test_periods():
    assert DEFAULTS.detection_period == Period(day("2016-02-01"), day("2017-01-31"))
    assert DEFAULTS.detection_days == Period(day("2016-12-31"), day("2017-01-31"))
    assert DEFAULTS.history(DEFAULTS.monitored_year) == Period(
        day("2015-12-01"), day("2017-12-31")
    )
    assert Period.year_ending(day("2016-02-29")).first == day("2015-03-01")
    subperiods = Period(day("2017-01-15"), day("2017-05-02")).split(months=2)
    assert list(map(str, subperiods)) == [
        "2017-01-15_2017-02-28",
        "2017-03-01_2017-04-30",
        "2017-05-01_2017-05-02",
    ]
    with pytest.raises(ValueError):
        Period(day("2017-01-02"), day("2017-01-01"))
