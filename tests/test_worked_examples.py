"""Test reports against small registers with hand-computed expected rows. All holders and trades are synthetic."""

from __future__ import annotations

import math
from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from datetime import date, datetime

import pytest

from tests.builders import day, trade, write_register
from tests.comparing import assert_same_rows
from tidemark.jobs import frequency
from tidemark.learning import trade_size
from tidemark.plans import behaviour, casework, controls, segments, valuation, what_if

HIGH = "High Value High Volume"
LOW = "Low Value Low Volume"
PEER_GROUP = ("Individual", HIGH)
WATCH = "Watch List"
STANDARD = "Standard List"
WHITE = "White List"
METRICS = ("avg", "peak")
NO_HISTORY = 1e6


def jan(day_of_month: int) -> date:
    return date(2017, 1, day_of_month)


def by(
    holder: str | None,
    fund: str | None,
    on: str,
    amount: float | None = 100.0,
    **others,
) -> dict:
    return trade(on, amount, holder_id=holder, fund_id=fund, **others)


# A EUR fund with a NAV of 10 on January 2 and 12 on January 5. The EUR/USD rate is 2 on January 1 and 3 on January 6.
PRICING_TABLES = {
    "funds": [("F", "EUR", 1)],
    "fund_prices": [("F", jan(2), 10.0), ("F", jan(5), 12.0)],
    "fx_rates": [("EUR", "USD", jan(1), 2.0), ("EUR", "USD", jan(6), 3.0)],
}
VALUATION_TABLES = PRICING_TABLES | {
    "pricing_rules": [("F", "02", day("2016-06-01"), code) for code in "DW"]
    + [("F", "02", jan(4), "M")],
    "minimum_rules": [
        ("F", "02", day("2016-01-01"), 100.0, 5.0),
        ("F", "02", jan(4), 200.0, 1.0),
    ],
    "ledger": [
        trade(
            jan(3),
            200.0,
            txn_id="a",
            txn_currency="EUR",
            units_confirmed=4.0,
            units_allotted=9.0,
        ),
        trade(jan(4), 399.0, txn_id="b", units_confirmed=0.0, units_allotted=0.5),
        trade(jan(5), 0.0, txn_id="c", txn_type="05", units_confirmed=3.0),
        trade(jan(8), 0.0, txn_id="d", txn_type="05", units_confirmed=3.0),
        trade(jan(9), 10.0, txn_id="e", txn_type="03", txn_currency="EUR"),
        trade(jan(1), math.nan, txn_id="f", txn_type="03"),
        trade(
            jan(1),
            5.0,
            txn_id="g",
            txn_type="03",
            txn_currency=None,
            fund_id="unlisted",
        ),
    ],
}
A, B, C, D, E, F, G = (
    (row["txn_id"], "H", row["fund_id"], row["trade_date"], row["txn_type"])
    for row in VALUATION_TABLES["ledger"]
)

# In 2017, P averages 200 per trade and 1.5 trades a day. Q (null amount), R (100) and the trust T (7) each trade once.
PROFILE_TABLES = {
    "holders": [*((holder, "Individual") for holder in "PQRS"), ("T", "Trust")],
    "ledger": [
        *[by("P", "F", "2017-02-01", amount) for amount in (100.0, 300.0)],
        *[
            by(holder, "F", "2017-02-02", amount)
            for holder, amount in zip("PQRT", (None, None, 100.0, 7.0))
        ],
        *[by(holder, "F", "2016-02-01") for holder in "PQS"],
    ],
}

# C's increase ratios of 1.5, 2, 3, 4 and 5 set the thresholds to 3 (Watch) and 4 (Standard, White). In January A's
# ratio is 3.5, N's is exactly 4, and X, Y and U trade without history. Trades with a null fund bring each 2017 total
# to USD 2,000 over two days, so that all individuals fall in the same peer group.
MONITORING_TABLES = {
    "holders": [*((holder, "Individual") for holder in "ACNUXYZ"), ("K", "Company")],
    "holder_info": [
        ("A", WATCH, WHITE),
        ("N", None, WATCH),
        ("X", WHITE, WHITE),
        ("Y", WHITE),
        ("U", "Unrated"),
    ],
    "ledger": [
        *[by("C", f"F{i}", "2016-01-10") for i in range(5)],
        *[
            by("C", f"F{i}", "2016-06-10", amount)
            for i, amount in enumerate((150.0, 200.0, 300.0, 400.0, 500.0))
        ],
        *[by("C", "F9", "2017-03-01", 400.0), by("C", "F9", "2017-08-01", 1600.0)],
        by("A", "F", "2016-03-01", txn_id="a1"),
        by(
            "A",
            "F",
            "2017-01-10",
            350.0,
            txn_id="a2",
            booked_at=datetime(2017, 1, 15, 23),
        ),
        *[
            by("N", "F", "2016-06-01"),
            by("N", "F", "2017-01-20", 400.0, txn_id="n2", txn_type="03"),
        ],
        *[
            by("X", "F", "2016-05-01"),
            by(
                "X",
                "G",
                "2017-01-30",
                50.0,
                txn_id="x2",
                booked_at=datetime(2017, 2, 5),
            ),
        ],
        *[
            by("Y", "G", "2017-01-31", 80.0, txn_id="y1"),
            by("U", "F", "2017-01-05", 70.0),
        ],
        *[
            by(holder, None, "2017-12-01", 2000.0 - spent)
            for holder, spent in zip("ANXYUK", (350, 400, 50, 80, 70, 0))
        ],
        *map(
            by,
            "?AZKY",
            ["F", None, "F", "F", "H"],
            ["2016-11-01"] * 5,
            (-5.0, 6.0, 7.0, 8.0, None),
        ),
    ],
    "corrections": [(1, "a2", 200.0), (2, "n2", 900.0)],
    "case_reviews": [
        *[
            (1, "A", "F", jan(10), 1),
            (2, "A", "F", day("2017-02-09"), 0),
            (3, "A", "F", day("2017-02-10"), 1),
        ],
        *[
            (4, "N", "F", jan(20), 0),
            (5, "?", "F", jan(10), 0),
            (6, "A", "F", jan(11), 1),
        ],
        *[(7, "A", "F", jan(10), None), (8, "A", "F", day("2016-03-01"), 1)],
    ],
}


def make_rows_for_both_metrics(
    rating: str, *keys: str, on: int, values: tuple
) -> list[tuple]:
    """Build the expected alerts for one trade: avg lasts until the end of detection, peak lasts one day."""
    return [
        (metric, *PEER_GROUP, rating, *keys, jan(on), jan(end), *values)
        for metric, end in zip(METRICS, (31, on))
    ]


def calendar_days(spark, data_dir):
    return controls.window_calendar(spark, data_dir).filter(
        "as_of IN ('2016-02-29', '2016-03-31', '2016-12-31')"
    )


CASES = {
    valuation.valuation_factors: (
        VALUATION_TABLES,
        [
            (*A, 200.0, "EUR", "EUR", 4.0, 10.0, 2.0, 0.0, jan(2), jan(1), 400.0),
            (*B, 399.0, "USD", "EUR", 0.5, 10.0, 1.0, 0.0, jan(2), jan(4), 399.0),
            (*C, 0.0, "USD", "EUR", 3.0, 12.0, 0.0, 2.0, jan(5), jan(1), 72.0),
            (*D, 0.0, "USD", "EUR", 3.0, None, 0.0, None, None, None, None),
            (*E, 10.0, "EUR", "EUR", 0.0, None, None, 0.0, None, None, None),
            (*F, None, "USD", "EUR", 0.0, None, 1.0, 0.0, None, jan(1), None),
            (*G, 5.0, None, None, 0.0, None, None, 0.0, None, None, None),
        ],
    ),
    valuation.unvalued_trades: (
        VALUATION_TABLES,
        [
            (*D, "EUR", "no_nav"),
            (*E, "EUR", "no_rate"),
            (*F, "USD", "no_amount"),
            (*G, None, "no_currency"),
        ],
    ),
    valuation.carried_quote_valuation: (
        VALUATION_TABLES,
        [
            (*A, 400.0, 400.0, 2),
            (*B, 399.0, 399.0, 0),
            (*C, 72.0, 72.0, 4),
            (*D, None, 108.0, 3),
            (*E, None, 30.0, 3),
        ]
        + [(*F, None, None, None), (*G, None, None, None)],
    ),
    valuation.below_minimum_trades: (
        VALUATION_TABLES,
        [(*B, 399.0, 400.0, 0.5, 1.0, True, True)],
    ),
    valuation.rules_in_force: (
        VALUATION_TABLES,
        [
            (
                "a",
                "F",
                "02",
                jan(3),
                day("2016-06-01"),
                "W",
                day("2016-01-01"),
                100.0,
                5.0,
            ),
            ("b", "F", "02", jan(4), jan(4), "M", jan(4), 200.0, 1.0),
            *[
                (txn, fund, code, on, *[None] * 5)
                for txn, _, fund, on, code in (C, D, E, F, G)
            ],
        ],
    ),
    # Three units are worth USD 60. Exactly 90 and 40 are within tolerance, and trades without units are not checked.
    valuation.settlement_reconciliation: (
        PRICING_TABLES
        | {
            "ledger": [
                trade(jan(3), paid, txn_id="t", units_allotted=3.0)
                for paid in (90.0, 93.0, 40.0, 30.0, -6.0, math.inf)
            ]
            + [trade(jan(3), None), trade(jan(6), None)]
        },
        [
            (
                "t",
                "H",
                "F",
                jan(3),
                "02",
                "USD",
                "EUR",
                paid,
                60.0,
                paid and paid / 60,
                finding,
            )
            for paid, finding in [
                (93.0, "too_high"),
                (30.0, "too_low"),
                (-6.0, "negative"),
                (None, "no_amount"),
            ]
        ],
    ),
    segments.peer_means: (
        PROFILE_TABLES,
        [("Individual", 3, 100.0, 3.5 / 3, 2, 1), ("Corporate", 1, 7.0, 1.0, 1, 1)],
    ),
    segments.segment_migration: (
        PROFILE_TABLES,
        [
            *[
                ("Individual", HIGH, to_segment, 1, 1 / 3)
                for to_segment in (HIGH, LOW, "none")
            ],
            ("Individual", "none", "High Value Low Volume", 1, 1.0),
            ("Corporate", "none", HIGH, 1, 1.0),
        ],
    ),
    controls.quote_quality: (
        {
            "fund_prices": [
                ("F", jan(1), 8.0),
                ("F", jan(1), 12.0),
                ("F", jan(6), 20.0),
                ("F", jan(7), 5.0),
            ]
            + [
                ("F", jan(7), 5.0),
                ("F", jan(9), 0.0),
                ("F", None, 1.0),
                ("G", jan(1), math.nan),
                (None, jan(1), 1.0),
            ],
            "fx_rates": [("EUR", "usd", jan(1), 2.0), ("EUR", "GBP", jan(2), 9.0)],
        },
        [
            ("nav", "F", 7, 2, 3, 1, jan(1), jan(7), 5, 4.0),
            ("nav", "G", 1, 1, 0, 0, None, None, None, None),
            ("fx", "EUR", 1, 0, 1, 0, jan(1), jan(1), None, None),
        ],
    ),
    controls.booking_delays: (
        {
            "ledger": [
                trade(jan(10), booked_at=datetime(2017, *on, 23))
                for on in [(1, 9), (1, 10), (1, 31), (2, 1)]
            ]
            + [trade(jan(10)), trade("2017-02-01")]
        },
        [
            ("2017-01", 5, 1, 2, 1, 0, 21, 21, 22),
            ("2017-02", 1, 1, 0, 0, None, None, None, None),
        ],
    ),
    calendar_days: (
        {
            "ledger": [
                trade(on)
                for on in (
                    "2015-01-29",
                    "2015-01-30",
                    "2015-12-31",
                    "2016-01-29",
                    "2016-01-30",
                )
            ]
        },
        [
            (
                *map(day, ("2016-02-29", "2016-01-30", "2015-01-30", "2016-01-29")),
                1,
                1,
                2,
            ),
            (
                *map(day, ("2016-03-31", "2016-03-01", "2015-03-01", "2016-02-29")),
                0,
                2,
                1,
            ),
            (
                *map(day, ("2016-12-31", "2016-12-01", "2015-12-01", "2016-11-30")),
                0,
                2,
                1,
            ),
        ],
    ),
    controls.no_history_trades: (
        {
            "ledger": [by("H", fund, "2016-01-10") for fund in "FFG"]
            + [
                by("H", "F", "2017-02-10"),
                by("H", "G", "2017-02-09"),
                by("H", "I", "2016-01-11"),
            ]
        },
        [
            ("H", "F", day("2016-01-10"), "new_holder", None, 2),
            ("H", "G", day("2016-01-10"), "new_holder", None, 1),
            ("H", "I", day("2016-01-11"), "new_fund", None, 1),
            ("H", "F", day("2017-02-10"), "dormant", day("2016-01-10"), 1),
        ],
    ),
    # G redeems exactly half within the window. In I, excess redemptions are ignored and purchases are matched LIFO.
    controls.quick_redemptions: (
        {
            "ledger": [
                trade(
                    jan(on),
                    fund_id=fund,
                    txn_type="02" if units > 0 else "03",
                    units_confirmed=float(abs(units)),
                )
                for fund, unit_changes in {
                    "F": [(1, 100), (2, 100), (8, -160)],
                    "G": [(1, 100), (8, -50), (9, -50)],
                    "I": [
                        (1, -500),
                        (2, 10),
                        (2, -4),
                        (3, -2),
                        (4, 30),
                        (5, -15),
                        (6, -15),
                        (20, 1e30),
                        (21, -9e30),
                    ],
                }.items()
                for on, units in unit_changes
            ]
        },
        [
            ("H", "F", jan(1), 100.0, 60.0, 0.6, jan(8)),
            ("H", "F", jan(2), 100.0, 100.0, 1.0, jan(8)),
            ("H", "I", jan(2), 10.0, 6.0, 0.6, jan(3)),
            ("H", "I", jan(4), 30.0, 30.0, 1.0, jan(6)),
            ("H", "I", jan(20), 1e30, 1e30, 1.0, jan(21)),
        ],
    ),
    controls.fund_turnover: (
        VALUATION_TABLES,
        [
            (grain, fund, month, *measures)
            for grains, fund, measures in [
                (("fund_month", "fund"), "F", (6, 3, 1, 799.0, 0.0, 72.0, 799.0)),
                (("fund_month", "fund"), "unlisted", (1, 1, 1, 0.0, 0.0, 0.0, 0.0)),
                (("month", "total"), "all", (7, 4, 1, 799.0, 0.0, 72.0, 799.0)),
            ]
            for grain, month in zip(grains, ("2017-01", "all"))
        ],
    ),
    controls.monitoring_coverage: (
        MONITORING_TABLES,
        [
            *[
                (month, "monitored", 1, 1, 100.0, 1.0)
                for month in ("2016-03", "2016-05")
            ],
            ("2016-06", "monitored", 6, 2, 1650.0, 1.0),
            *[
                ("2016-11", "unknown_holder", 1, 1, 5.0, 0.2),
                ("2016-11", "no_fund", 1, 1, 6.0, 0.2),
            ],
            *[
                ("2016-11", "unsegmented", 1, 1, 7.0, 0.2),
                ("2016-11", "no_threshold", 1, 1, 8.0, 0.2),
            ],
            ("2016-11", "unvalued", 1, 1, 0.0, 0.2),
            *[
                ("2017-01", "monitored", 4, 4, 880.0, 0.8),
                ("2017-01", "unrated", 1, 1, 70.0, 0.2),
            ],
        ],
    ),
    behaviour.alerts_by_trade_type: (
        MONITORING_TABLES,
        [
            *make_rows_for_both_metrics(
                WATCH, "A", "F", "02", on=10, values=(350.0, 100.0, 3.5)
            ),
            *make_rows_for_both_metrics(
                STANDARD, "N", "F", "03", on=20, values=(400.0, None, NO_HISTORY)
            ),
            *make_rows_for_both_metrics(
                WHITE, "X", "G", "02", on=30, values=(50.0, None, NO_HISTORY)
            ),
            *make_rows_for_both_metrics(
                WHITE, "Y", "G", "02", on=31, values=(80.0, None, NO_HISTORY)
            ),
        ],
    ),
    # Across all funds, C's increase ratios are 3.1 (avg) and 5 (peak), and X has trade history.
    behaviour.cross_fund_alerts: (
        MONITORING_TABLES,
        [
            ("avg", *PEER_GROUP, WATCH, "A", jan(10), jan(31), 350.0, 100.0, 3.5),
            ("avg", *PEER_GROUP, STANDARD, "N", jan(20), jan(31), 400.0, 100.0, 4.0),
            *make_rows_for_both_metrics(
                WHITE, "Y", on=31, values=(80.0, None, NO_HISTORY)
            ),
        ],
    ),
    casework.alert_evidence: (
        MONITORING_TABLES,
        [
            (metric, *evidence)
            for metric in METRICS
            for evidence in [
                (
                    WATCH,
                    "A",
                    "F",
                    jan(10),
                    "lookback",
                    "a1",
                    day("2016-03-01"),
                    "02",
                    100.0,
                ),
                (WATCH, "A", "F", jan(10), "trigger", "a2", jan(10), "02", 350.0),
                (WHITE, "X", "G", jan(30), "trigger", "x2", jan(30), "02", 50.0),
                (WHITE, "Y", "G", jan(31), "trigger", "y1", jan(31), "02", 80.0),
            ]
        ],
    ),
    casework.review_hit_rates: (
        MONITORING_TABLES,
        [(HIGH, 2, 1, 1, 1, 2 / 3, 2 / 3), ("none", 0, 0, 0, 1, None, None)],
    ),
    casework.investigation_queue: (
        MONITORING_TABLES,
        [
            (WATCH, "A", 1, 2, 1, 0, 350.0, jan(10)),
            (WHITE, "Y", 1, 2, 1, 2, 80.0, jan(31)),
            (WHITE, "X", 2, 2, 1, 2, 50.0, jan(30)),
        ],
    ),
    casework.alert_rates: (
        MONITORING_TABLES,
        [
            *[
                (*PEER_GROUP, WATCH, 1, 1, 1, 1, 0, 1.0),
                (*PEER_GROUP, WHITE, 2, 2, 2, 2, 4, 1.0),
            ],
            *[
                (*PEER_GROUP, rating, 1, 0, 0, 0, 0, 0.0)
                for rating in (STANDARD, "Unrated")
            ],
        ],
    ),
    casework.near_miss_sample: (
        MONITORING_TABLES,
        [(metric, STANDARD, 1, "N", "F", 4.0, 4.0, 1) for metric in METRICS],
    ),
    what_if.threshold_tuning: (
        MONITORING_TABLES,
        [
            (
                metric,
                rating,
                percent,
                *(
                    (2, 2, 2)
                    if rating == WHITE
                    else (1, 0, 1) if percent < 75 else (0, 0, 0)
                ),
            )
            for metric in METRICS
            for rating in (WATCH, STANDARD, WHITE)
            for percent in (*range(50, 100, 5), 99)
        ],
    ),
    # With a one-month trigger window, a six-month lookback excludes N's first trade.
    what_if.window_tuning: (
        MONITORING_TABLES,
        [
            (*windows, metric, 5, alerted, alerted, 3)
            for metric in METRICS
            for windows, alerted in [((1, 12), 3), ((1, 6), 4), ((3, 6), 3)]
        ],
    ),
    what_if.threshold_backtest: (
        MONITORING_TABLES,
        [(metric, *PEER_GROUP, 0.5, 3.0, 1, 1, 1.0, 4.0, 4 / 3) for metric in METRICS]
        + [
            (metric, *PEER_GROUP, quantile, 4.0, 1, 0, 0.0, 4.0, 1.0)
            for metric in METRICS
            for quantile in (0.75, 0.95)
        ],
    ),
    what_if.correction_impact: (
        MONITORING_TABLES,
        [
            (metric, *impact)
            for metric in METRICS
            for impact in [
                (WATCH, "A", "F", 1, 0, 3.5, None, "withdrawn"),
                (STANDARD, "N", "F", 0, 1, None, 9.0, "new"),
                (STANDARD, "C", "F9", 1, 1, NO_HISTORY, NO_HISTORY, "kept"),
                *[
                    (WHITE, holder, "G", 1, 1, NO_HISTORY, NO_HISTORY, "kept")
                    for holder in "XY"
                ],
            ]
        ],
    ),
    what_if.late_booking_impact: (
        MONITORING_TABLES,
        [
            ("avg", WATCH, "A", "F", jan(10), jan(15), 22, 17, "delayed"),
            ("peak", WATCH, "A", "F", jan(10), None, 1, 0, "missed"),
            ("avg", WHITE, "X", "G", jan(30), None, 2, 0, "missed"),
            ("peak", WHITE, "X", "G", jan(30), None, 1, 0, "missed"),
            *[
                (metric, WHITE, "Y", "G", jan(31), jan(31), 1, 1, "timely")
                for metric in METRICS
            ],
        ],
    ),
    what_if.rating_change_impact: (
        MONITORING_TABLES,
        [
            ("A", 2, 0, -2),
            ("N", 0, 2, 2),
            ("U", 0, 2, 2),
            ("X", 2, 2, 0),
            ("Y", 2, 2, 0),
        ],
    ),
    # Peaks are twice the lookback average, doubled or halved, so twelve residuals are +/-ln 2 and the new one is ln 4.
    trade_size.trade_size_model: (
        {
            "holders": [("H", None)],
            "ledger": [
                by("H", f"{baseline}/{i}", on, amount)
                for baseline in (10.0, 100.0, 1000.0)
                for i, factor in enumerate((4, 1, 4, 1))
                for on, amount in (
                    ("2016-01-10", baseline),
                    ("2016-06-10", baseline * factor),
                )
            ]
            + [by("H", "F", "2016-03-01", 50.0), by("H", "F", "2017-01-10", 400.0)],
        },
        [
            (
                jan(10),
                *PEER_GROUP,
                STANDARD,
                "H",
                "F",
                400.0,
                50.0,
                100.0,
                2 / math.sqrt(1.2),
            )
        ],
    ),
    # Three trades against 1.5 a month set the threshold to 2. Duplicate holder_info rows double-count every trade.
    frequency.frequency_alerts: (
        {
            "holders": [("H", None)],
            "holder_info": [("H", WATCH)] * 2,
            "ledger": [
                by("H", "E", on)
                for on in [
                    "2016-01-10",
                    "2016-01-11",
                    "2016-02-20",
                    *["2016-06-10"] * 3,
                ]
            ]
            + [by("H", "F", on) for on in ("2016-05-01", "2017-01-10", "2017-01-10")]
            + [by("H", "F", "2017-01-20", None), by("H", "G", "2017-01-31")],
        },
        [
            (*PEER_GROUP, WATCH, "H", "F", jan(20), jan(31), 6, 2.0, 3.0, 2.0),
            (*PEER_GROUP, WATCH, "H", "G", jan(31), jan(31), 2, None, NO_HISTORY, 2.0),
        ],
    ),
}


@pytest.fixture(scope="module")
def results(request, spark, tmp_path_factory) -> Iterator[dict[object, Future]]:
    """Run the selected reports in a thread pool and yield their futures, keyed by report."""
    selected = [
        item.callspec.params["report"]
        for item in request.session.items
        if item.module is request.module
    ]
    data_dirs = {
        report: write_register(tmp_path_factory.mktemp("worked"), **CASES[report][0])
        for report in selected
    }
    pool = ThreadPoolExecutor(max_workers=4)
    yield {
        report: pool.submit(lambda func: func(spark, data_dirs[func]).toArrow(), report)
        for report in selected
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("report", CASES, ids=lambda report: report.__name__)
def test_report_returns_expected_rows(report, results):
    assert_same_rows(results[report].result(), CASES[report][1])
