"""Test that trades with extreme dates (``date.min``, ``date.max``) are processed normally at no extra cost."""

from datetime import date
from functools import partial

import pytest

from tests.builders import day, trade, write_register
from tests.comparing import assert_same_rows
from tidemark import Monitor
from tidemark.learning import anomalies, triage
from tidemark.plans import controls, estimates, valuation
from tidemark.session import run_concurrently

DATES = [date.min, day("2016-05-02"), day("2017-05-02"), date.max]
MONTHS = ["0001-01", "2016-05", "2017-05", "9999-12"]


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory) -> str:
    transfer_legs = [
        trade(trade_date, 0.0, txn_type="05", units_confirmed=2.0, holder_id=holder)
        for trade_date in DATES
        for holder in "HI"
    ]
    return write_register(
        tmp_path_factory.mktemp("stray"),
        ledger=[*map(trade, DATES), *transfer_legs],
        holders=[("H", None), ("I", None)],
        funds=[("F", "USD", 1)],
        fund_prices=[("F", DATES[1], 10.0)],
        fx_rates=[("EUR", "USD", DATES[1], 2.0), ("USD", "USD", DATES[1], 3.0)],
        case_reviews=[(i, "H", "F", DATES[1 + i // 2], i % 2) for i in range(4)],
    )


def test_extreme_dates_do_not_expand_rate_table(spark, data_dir):
    monitor = Monitor.from_folder(spark, data_dir)
    spans_df = monitor.rates(monitor.whole_period).select(
        "currency", "first_day", "last_day"
    )
    assert_same_rows(
        spans_df, [(currency, DATES[1], DATES[1]) for currency in ("EUR", "USD")]
    )


def test_full_ledger_reports_include_extreme_dates(spark, data_dir):
    reports = [
        *(controls.fund_turnover, valuation.transfer_values, valuation.transfer_groups),
        *(
            estimates.approx_trade_sizes,
            anomalies.behaviour_anomaly_scores,
            triage.review_triage_model,
        ),
    ]
    turnover, transfers, groups, sizes, scores, reviews = run_concurrently(
        spark,
        *[
            partial(lambda report: report(spark, data_dir).collect(), report)
            for report in reports
        ]
    )
    monthly_purchases = {
        row.trade_month: row.purchases_usd for row in turnover if row.grain == "month"
    }
    assert monthly_purchases == dict(zip(MONTHS, [100, 200, 100, 100]))
    assert {row.trade_date: row.amount_usd for row in transfers} == dict(
        zip(DATES, [None, 40, None, None])
    )
    assert sorted(row.holder_id for row in groups) == ["H", "I"]
    assert {row.trade_month for row in sizes} == {*MONTHS, "all"}
    assert len(scores) == len(MONTHS) and reviews
