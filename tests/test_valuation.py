"""Test dimensions, quotes and USD valuation against hand-calculated expected values."""

import math

from pyspark.sql import functions as F

from tests.builders import day, create_dataframe, trade, write_register
from tests.comparing import assert_same_rows
from tidemark import ALL, Monitor, Period
from tidemark.operators import cross_rates, dimensions, quotes, transfers
from tidemark.operators.activity import as_activity, scale_activity, sum_activity
from tidemark.settings import DEFAULTS, HOLDING

JANUARY = Period(day("2017-01-01"), day("2017-01-31"))


def jan(day_of_month: int):
    return JANUARY.first.replace(day=day_of_month)


def test_holders_get_segment_and_rating_per_info_row(spark):
    holders_df = create_dataframe(
        spark,
        "holders",
        [("a", "Individual"), ("b", "Trust"), ("c", None), ("d", "individual")],
    )
    info_df = create_dataframe(
        spark,
        "holder_info",
        [
            ("a", "Watch List", None),
            ("a", "Watch List", ""),
            ("b", None, "x"),
            ("z", "y", "y"),
        ],
    )
    assert_same_rows(
        dimensions.describe_holders(holders_df, info_df, "proposed_rating"),
        [
            ("a", "Individual", "Standard List"),
            ("a", "Individual", ""),
            ("b", "Corporate", "x"),
            ("c", "Individual", "Standard List"),
            ("d", "Corporate", "Standard List"),
        ],
    )
    counts_df = dimensions.count_holder_ratings(holders_df, info_df).select(
        "holder_id", "copies"
    )
    assert_same_rows(counts_df, [("a", 2), ("b", 1), ("c", 1), ("d", 1)])


def test_latest_rules_join_fans_out_on_ties_and_keeps_unmatched_rules(spark):
    pricing_rules_df = create_dataframe(
        spark,
        "pricing_rules",
        [
            ("F", "02", jan(1), "Q"),
            ("F", "02", jan(9), "D"),
            ("F", "02", jan(9), "D"),
            ("F", "03", None, "W"),
        ],
    )
    minimum_rules_df = create_dataframe(
        spark,
        "minimum_rules",
        [*[("F", "02", jan(2), 5.0, None)] * 3, ("G", "02", jan(2), math.nan, 1.0)],
    )
    assert_same_rows(
        dimensions.join_latest_rules(pricing_rules_df, minimum_rules_df),
        [*[("F", "02", "D", 5.0, None)] * 6, ("G", "02", None, None, 1.0)],
    )


def test_prices_are_averaged_per_day_and_forward_filled_to_last_quote(spark):
    prices_df = create_dataframe(
        spark,
        "fund_prices",
        [
            ("F", jan(1), 10.0),
            ("F", jan(1), 12.0),
            ("F", jan(2), 0.0),
            ("F", jan(4), 20.0),
        ],
    )

    def get_daily_nav(end_day: int, carry_forward: bool = False):
        return quotes.explode_intervals_to_days(
            quotes.nav_spans(prices_df, Period(jan(1), jan(end_day)), carry_forward)
        ).select("effective_date", "nav")

    assert_same_rows(
        get_daily_nav(9),
        [(jan(1), 11.0), (jan(2), 11.0), (jan(3), 11.0), (jan(4), 20.0)],
    )
    assert_same_rows(get_daily_nav(3), [(jan(1), 11.0)])
    assert_same_rows(
        get_daily_nav(2, carry_forward=True), [(jan(1), 11.0), (jan(2), 11.0)]
    )


def test_stored_usd_quote_is_averaged_with_identity_rate(spark):
    rates_df = quotes.daily_rates(
        create_dataframe(spark, "fx_rates", [("USD", "usd", jan(31), 3.0)]), JANUARY
    )
    assert_same_rows(rates_df.groupBy("rate").count(), [(1.0, 730), (2.0, 1)])


def test_old_usd_quote_is_forward_filled_until_identity_rate_series_starts(spark):
    old_quotes_df = create_dataframe(
        spark,
        "fx_rates",
        [
            ("USD", "USD", day("2015-01-27"), 5.0),
            ("USD", "USD", day("2015-01-29"), 3.0),
        ],
    )
    assert_same_rows(
        quotes.daily_rates(old_quotes_df, JANUARY).groupBy("rate").count(),
        [(5.0, 2), (3.0, 3), (1.0, 731)],
    )


def test_valuation_uses_txn_currency_for_cash_and_fund_currency_for_units(
    spark, tmp_path
):
    ledger = [
        trade(
            "2017-01-10", 200.0, txn_id="cash", txn_currency="EUR", fund_id="unpriced"
        ),
        trade(
            "2017-01-10", 999.0, txn_id="transfer", txn_type="05", units_allotted=10.0
        ),
        trade(
            "2017-01-11",
            999.0,
            txn_id="after last price",
            txn_type="05",
            units_allotted=10.0,
        ),
        trade(
            "2017-01-10", -8.0, txn_id="stranger", txn_type="03", holder_id="unknown"
        ),
    ]
    data_dir = write_register(
        tmp_path,
        ledger=ledger,
        holders=[("H", None)],
        funds=[("F", "EUR", 1), ("F", "USD", 0)],
        fund_prices=[("F", jan(10), 4.0)],
        fx_rates=[("EUR", "USD", jan(1), 0.5), ("EUR", "USD", jan(20), 0.7)],
    )
    assert_same_rows(
        Monitor.from_folder(spark, data_dir)
        .valued(ALL, JANUARY)
        .select("txn_id", "risk_rating", "amount_usd"),
        [
            ("cash", "Standard List", 100.0),
            ("transfer", "Standard List", 20.0),
            ("after last price", "Standard List", None),
            ("stranger", None, -8.0),
        ],
    )


def test_weighted_activity_totals_match_duplicated_valued_trades(spark, awkward_dir):
    monitor = Monitor.from_folder(spark, awkward_dir)
    year = DEFAULTS.segmentation_period
    weights_df = (
        monitor.holder_ratings()
        .groupBy("holder_id")
        .agg(F.sum("copies").alias("copies"))
    )
    weighted_df = scale_activity(
        monitor.activity(ALL, year).join(weights_df, "holder_id", "left"), "copies"
    )
    keys = [*HOLDING, "trade_date", "txn_type"]
    assert_same_rows(
        sum_activity(weighted_df, keys),
        sum_activity(as_activity(monitor.valued(ALL, year)), keys),
    )


def test_cross_rates_use_shortest_path_and_break_ties_by_intermediate_currency(spark):
    edges = [
        ("B", "USD", 2.0),
        ("A", "usd", 3.0),
        ("C", "B", 5.0),
        ("C", "A", 7.0),
        ("D", "C", 11.0),
        ("C", "D", 13.0),
    ]
    edges += [("X", "Y", 1.0), ("Y", "X", 1.0), ("USD", "X", 1.0)]
    pairs_df = cross_rates.build_daily_pair_rates(
        create_dataframe(
            spark, "fx_rates", [(src, dst, jan(5), rate) for src, dst, rate in edges]
        ),
        JANUARY,
    )
    paths_df = cross_rates.find_shortest_usd_paths(pairs_df).drop("effective_date")
    assert_same_rows(
        paths_df, [("A", 1, 3.0), ("B", 1, 2.0), ("C", 2, 21.0), ("D", 3, 231.0)]
    )


def test_only_transfers_between_exactly_two_holders_are_paired(spark):
    holders_by_units = {1.0: "ba", 2.0: "aab", 3.0: "aa", 4.0: "abc", 0.0: "ab"}
    transfer_legs = [
        trade(txn_type="05", holder_id=holder, units_confirmed=units)
        for units, holders in holders_by_units.items()
        for holder in holders
    ]
    paired_df = transfers.pair_transfers(
        create_dataframe(spark, "ledger", transfer_legs)
    ).select("units", "holder_a", "holder_b")
    assert_same_rows(paired_df, [(1.0, "a", "b"), (2.0, "a", "b")])
