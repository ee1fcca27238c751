"""Test that aggregation, comparison and alerting handle arbitrarily large finite amounts."""

from datetime import timedelta

import pytest

from tests.builders import day, create_dataframe, trade, write_register
from tests.comparing import assert_same_rows
from tidemark import Monitor, Period, Windows
from tidemark.operators.activity import as_activity
from tidemark.operators.comparison import compare_windows, explode_comparison_by_day
from tidemark.operators.segmentation import (
    aggregate_holder_totals,
    profile_holders,
    segment_holders,
)
from tidemark.operators.trimming import segment_against_trimmed_means
from tidemark.plans import controls
from tidemark.settings import DEFAULTS


def activity(spark, rows):
    return as_activity(
        create_dataframe(
            spark,
            "qual_segment string, holder_id string, trade_date date, amount_usd double",
            rows,
        )
    )


def test_large_trades_are_monitored_aggregated_and_trigger_alerts(spark, tmp_path):
    large_amounts = {"H": 2e22, "I": 1e300}
    ledger = [trade("2016-06-01", holder_id=holder) for holder in large_amounts]
    ledger += [
        trade("2017-01-10", amount, holder_id=holder)
        for holder in large_amounts
        for amount in (large_amounts[holder], 100.0)
    ]
    data_dir = write_register(
        tmp_path, ledger=ledger, holders=[(holder, None) for holder in large_amounts]
    )
    monitor = Monitor.from_folder(spark, data_dir)

    amounts_df = monitor.monitored_trades(DEFAULTS.detection_period).select(
        "amount_usd"
    )
    assert_same_rows(amounts_df, [(row["settlement_amount"],) for row in ledger])
    assert_same_rows(
        monitor.profiles().select("holder_id", "total_amount"), large_amounts.items()
    )
    turnover_df = controls.fund_turnover(spark, data_dir).filter("grain = 'total'")
    assert_same_rows(
        turnover_df.select("unvalued_count", "purchases_usd", "net_usd"),
        [(0, 1e300, 1e300)],
    )

    schema = "metric string, qual_segment string, quant_segment string, percentile double, threshold double"
    thresholds = [
        ("peak", "Individual", f"{level} Value High Volume", 0.75, 2.0)
        for level in ("Low", "High")
    ]
    alerts_df = monitor.using(
        monitor.segments, create_dataframe(spark, schema, thresholds)
    ).alerts()
    assert_same_rows(
        alerts_df.select("holder_id", "quant_segment", "trigger_value", "increase"),
        [
            ("H", "Low Value High Volume", 2e22, 2e20),
            ("I", "High Value High Volume", 1e300, 1e298),
        ],
    )


def test_constant_amounts_show_no_increase_at_any_magnitude(spark):
    amounts = [
        0.07,
        8.5e11,
        1.2e12,
        3.3e12,
        7.8e13,
        1e15,
        9.9e21,
        1.1e22,
        3.3e25,
        1e300,
        1.7e308,
    ]
    dates = [day("2016-01-01") + timedelta(days=i * i % 360) for i in range(150)]
    activity_df = activity(
        spark,
        [
            ("", str(amount), trade_date, amount)
            for amount in amounts
            for trade_date in dates
        ],
    )
    spans_df = compare_windows(
        activity_df, ["holder_id"], DEFAULTS.calibration_period, Windows(), 0.0
    )
    metrics_df = spans_df.select(
        "holder_id", "trigger_avg", "increase_avg", "increase_peak"
    ).distinct()
    assert_same_rows(
        metrics_df, [(str(amount), amount, 0.0, 0.0) for amount in amounts]
    )


def test_large_amounts_cause_no_rounding_error_after_leaving_window(spark):
    rows = [
        ("2016-01-01", 1e300),
        ("2016-01-02", 2e22),
        ("2016-06-01", 10.0),
        ("2017-03-01", 30.0),
    ]
    activity_df = activity(
        spark, [("", "H", day(trade_date), amount) for trade_date, amount in rows]
    )
    spans_df = compare_windows(
        activity_df,
        ["holder_id"],
        Period(day("2016-01-01"), day("2017-03-01")),
        Windows(),
        0.0,
    )
    means = {
        str(row.as_of): (row.trigger_avg, row.lookback_avg)
        for row in explode_comparison_by_day(spans_df).collect()
    }
    assert means["2016-02-01"] == pytest.approx((2e22, 1e300))
    assert means["2016-06-01"] == pytest.approx((10, 5e299)) and means[
        "2017-03-01"
    ] == (30, 10)


def test_profiles_with_large_amounts_are_segmented_and_trimmed(spark):
    trade_date = day("2017-01-02")
    rows = [
        ("Corporate", f"C{i}", trade_date, 9.9e21)
        for i in range(7)
        for _ in range(2000)
    ]
    rows += [("Individual", f"I{i}", trade_date, float(i)) for i in range(21)] + [
        ("Individual", "V", trade_date, 1e300)
    ]
    profiles_df = profile_holders(
        aggregate_holder_totals(activity(spark, rows), ["holder_id", "qual_segment"])
    )

    def get_high_value_ids(segments_df):
        return {
            row.holder_id
            for row in segments_df.collect()
            if row.quant_segment.startswith("High")
        }

    expected_ids = {"V", *(f"C{i}" for i in range(7))}
    assert get_high_value_ids(segment_holders(profiles_df)) == expected_ids
    assert get_high_value_ids(
        segment_against_trimmed_means(profiles_df)
    ) == expected_ids | {f"I{i}" for i in range(10, 21)}
