"""Valuation of eligible trades in US dollars."""

from __future__ import annotations

from collections.abc import Collection, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    datediff,
    greatest,
    lit,
    try_divide,
    when,
)

from tidemark.functions import valuation as rules
from tidemark.functions.money import finite_or_null
from tidemark.operators.activity import as_activity, scale_activity
from tidemark.operators.dimensions import RULE_KEY, get_current_funds
from tidemark.operators.eligibility import TRADE_IDENTITY
from tidemark.operators.frames import union_all
from tidemark.operators.joins import lookup, point_in_time_lookup, salted_lookup_join
from tidemark.operators.quotes import USD

VALUED_COLUMNS = (
    *TRADE_IDENTITY,
    "qual_segment",
    "risk_rating",
    "price_frequency",
    "min_amount",
    "min_units",
    "amount_usd",
)

# The NAV table grows with the number of funds, so wide buckets keep it close to one row per quote. There are few
# currencies, so FX rates are expanded to daily rows and looked up with a single probe.
_NAV_BUCKET_DAYS = 32
_RATE_BUCKET_DAYS = 1


@dataclass(frozen=True)
class ValuationTables:
    """Lookup tables for valuing one period's trades, plus the hot holder and fund keys that skew the joins."""

    holders: DataFrame
    fund_terms: DataFrame
    navs: DataFrame
    rates: DataFrame
    hot_keys: Mapping[str, Collection[str]]
    has_transfers: bool = True


def attach_nav(trades: DataFrame, navs: DataFrame) -> DataFrame:
    """Add the fund's ``nav`` as of the trade date, with ``nav_quoted_on`` and ``nav_is_last``."""
    renamed_navs = navs.withColumnsRenamed(
        {"quoted_on": "nav_quoted_on", "is_last": "nav_is_last"}
    )
    return point_in_time_lookup(
        trades, renamed_navs, ["fund_id"], "trade_date", _NAV_BUCKET_DAYS
    )


def attach_rate(
    trades: DataFrame, rates: DataFrame, currency_col: str, rate_col: str = "rate"
) -> DataFrame:
    """Add the USD rate for ``currency_col`` as of the trade date, with columns named as in ``attach_nav``."""
    renames = {
        "currency": currency_col,
        "rate": rate_col,
        "quoted_on": f"{rate_col}_quoted_on",
        "is_last": f"{rate_col}_is_last",
    }
    with_rate = point_in_time_lookup(
        trades,
        rates.withColumnsRenamed(renames),
        [currency_col],
        "trade_date",
        _RATE_BUCKET_DAYS,
    )
    usd_defaults = {rate_col: lit(1.0), renames["quoted_on"]: col("trade_date")}
    is_usd = col(currency_col) == USD
    return with_rate.withColumns(
        {
            name: coalesce(name, when(is_usd, value))
            for name, value in usd_defaults.items()
        }
    )


def value_trades(
    trades: DataFrame, tables: ValuationTables, nav_for_all: bool = False
) -> DataFrame:
    """Enrich trades with holder attributes, fund terms, valuation factors and ``amount_usd``.

    Only transfers are valued at NAV, so other trades skip that join and its shuffle unless ``nav_for_all`` is set.
    The result has one row per combination of matches, and unmatched trades are retained.
    """
    return attach_holder(price_trades(trades, tables, nav_for_all), tables)


def price_trades(
    trades: DataFrame, tables: ValuationTables, nav_for_all: bool = False
) -> DataFrame:
    """Value trades as in ``value_trades`` but without the holder join, which does not affect amounts."""
    if nav_for_all:
        priced = attach_nav(trades, tables.navs)
    else:
        # When has_transfers is false, the predicate constant-folds to false and Spark prunes the whole branch.
        transfers = attach_nav(
            trades.filter(rules.is_transfer() & tables.has_transfers), tables.navs
        )
        priced = union_all([trades.filter(~rules.is_transfer()), transfers])
    with_terms = salted_lookup_join(
        priced, tables.fund_terms, RULE_KEY, tables.hot_keys["fund_id"], TRADE_IDENTITY
    )
    with_currency = with_terms.withColumn("needed_currency", rules.valuation_currency())
    return attach_rate(with_currency, tables.rates, "needed_currency").withColumn(
        "amount_usd", rules.amount_usd()
    )


def attach_holder(trades: DataFrame, tables: ValuationTables) -> DataFrame:
    return salted_lookup_join(
        trades,
        tables.holders,
        ["holder_id"],
        tables.hot_keys["holder_id"],
        TRADE_IDENTITY,
    )


def value_cash_trades(trades: DataFrame, rates: DataFrame) -> DataFrame:
    """Add ``amount_usd`` to purchases and redemptions, which only need the transaction currency's FX rate."""
    return attach_rate(trades, rates, "txn_currency").withColumn(
        "amount_usd", rules.cash_value()
    )


def value_units(
    unit_movements: DataFrame, funds: DataFrame, navs: DataFrame, rates: DataFrame
) -> DataFrame:
    """Add ``amount_usd`` to rows with ``units``, producing one row per current base currency of the fund.

    ``versions`` counts the fund's current versions with that currency; it is 1 if the fund has no current record.
    """
    currencies = (
        get_current_funds(funds)
        .groupBy("fund_id", "base_currency")
        .agg(count("*").alias("versions"))
    )
    with_currency = lookup(
        attach_nav(unit_movements, navs), currencies, ["fund_id"]
    ).fillna({"versions": 1})
    return attach_rate(with_currency, rates, "base_currency").withColumn(
        "amount_usd", rules.transfer_value(col("units"))
    )


def compute_amount_upper_bound(
    ledger: DataFrame, fx_rates: DataFrame, fund_prices: DataFrame | None
) -> float:
    """Return an upper bound on any trade's absolute USD amount.

    The bound is the product of the largest valuation factors, found in one scan of a few columns.
    ``fund_prices`` may be None if there are no transfers.
    """
    factors = [
        (ledger, {"cash": col("settlement_amount")}),
        (fx_rates, {"rate": col("buy_rate")}),
    ]
    if fund_prices is not None:
        factors[0][1]["units"] = greatest(
            finite_or_null("units_confirmed"), finite_or_null("units_allotted")
        )
        factors.append((fund_prices, {"nav": col("nav")}))
    factor_values = union_all(
        table.withColumns(columns).select(*columns) for table, columns in factors
    )
    maxima = (
        factor_values.agg(
            *[
                F.max(F.abs(finite_or_null(name))).alias(name)
                for name in factor_values.columns
            ]
        )
        .first()
        .asDict()
    )
    cash, units, nav, rate = (
        max(maxima.get(name) or 1.0, 1.0) for name in ("cash", "units", "nav", "rate")
    )
    return max(cash, units * nav) * rate


def build_weighted_activity(
    trades: DataFrame,
    duplicate_term_counts: DataFrame,
    rates: DataFrame,
    funds: DataFrame,
    navs: DataFrame | None,
    limb_count: int,
) -> DataFrame:
    """Convert trades to weighted activity rows whose totals match ``value_trades`` before its holder join.

    Duplicate fund terms become a weight on the trade instead of a join fan-out. Purchases and redemptions therefore
    join only to the FX rates and the few funds with duplicates, and reach the first aggregation without a
    shuffle. ``navs`` may be None if there are no transfers.
    """
    activity_dfs = [
        as_activity(
            value_cash_trades(trades.filter(~rules.is_transfer()), rates), limb_count
        )
    ]
    if navs is not None:
        transfers = trades.filter(rules.is_transfer()).withColumn(
            "units", rules.effective_units()
        )
        activity_dfs.append(
            scale_activity(
                as_activity(value_units(transfers, funds, navs, rates), limb_count),
                "versions",
            )
        )
    return scale_activity(
        lookup(union_all(activity_dfs), duplicate_term_counts, RULE_KEY), "copies"
    )


def select_valuation_factors(valued_trades: DataFrame) -> DataFrame:
    """Select the audit trail for each amount: units, NAV, FX rates and their quote dates."""
    return valued_trades.select(
        *TRADE_IDENTITY,
        "settlement_amount",
        "txn_currency",
        "base_currency",
        rules.effective_units().alias("units"),
        "nav",
        rules.txn_rate().alias("txn_rate"),
        rules.base_rate().alias("base_rate"),
        "nav_quoted_on",
        "rate_quoted_on",
        "amount_usd",
    )


def explain_unvalued(valued_trades: DataFrame) -> DataFrame:
    """Return the trades with a null ``amount_usd``, each with the missing valuation factor as its ``reason``."""
    unvalued = valued_trades.filter(col("amount_usd").isNull())
    return unvalued.select(
        *TRADE_IDENTITY, "needed_currency", rules.missing_value_reason().alias("reason")
    )


def compare_carried_valuation(forward_filled_trades: DataFrame) -> DataFrame:
    """Return each trade's value at forward-filled quotes, the age of its oldest quote and its standard value.

    The standard valuation differs only after a series' last quote, so it is derived without extra joins.
    """
    nav_age, rate_age = (
        datediff("trade_date", f"{factor}_quoted_on") for factor in ("nav", "rate")
    )
    nav_age = when(rules.is_transfer(), nav_age)
    series_ended = (col("nav_is_last") & (nav_age > 0)) | (
        col("rate_is_last") & (rate_age > 0)
    )
    return forward_filled_trades.withColumnRenamed("amount_usd", "carried_usd").select(
        *TRADE_IDENTITY,
        when(~series_ended.eqNullSafe(True), col("carried_usd")).alias("amount_usd"),
        "carried_usd",
        when(col("carried_usd").isNotNull(), greatest(nav_age, rate_age)).alias(
            "quote_age_days"
        ),
    )


def find_below_minimum(valued_trades: DataFrame, rates: DataFrame) -> DataFrame:
    """Return the trades whose amount or number of units is positive but below the fund's minimum."""
    with_minimums = attach_rate(
        valued_trades, rates, "base_currency", "minimum_rate"
    ).select(
        *TRADE_IDENTITY,
        "amount_usd",
        (col("min_amount") * col("minimum_rate")).alias("minimum_usd"),
        rules.effective_units().alias("units"),
        "min_units",
    )
    checks = {
        "below_amount": ("amount_usd", "minimum_usd"),
        "below_units": ("units", "min_units"),
    }
    flags = {
        flag: ((col(value_col) > 0) & (col(value_col) < col(min_col))).eqNullSafe(True)
        for flag, (value_col, min_col) in checks.items()
    }
    return with_minimums.withColumns(flags).filter(
        col("below_amount") | col("below_units")
    )


def reconcile_settlements(
    trades: DataFrame, tables: ValuationTables, max_ratio: float
) -> DataFrame:
    """Return purchases and redemptions whose settlement is not within a factor of ``max_ratio`` of their units' value.

    The holder join only duplicates rows, so it is applied to the few discrepancies rather than to all trades.
    """
    priced = attach_rate(
        price_trades(trades, tables, nav_for_all=True),
        tables.rates,
        "base_currency",
        "fund_rate",
    )
    expected_amount = finite_or_null(
        try_divide(rules.effective_units() * col("nav") * col("fund_rate"), "rate")
    )
    settlement_amount = col("settlement_amount")
    ratio = try_divide("settlement_amount", "expected_amount")
    discrepancy_type = (
        when(settlement_amount.isNull() | (settlement_amount == 0), "no_amount")
        .when(settlement_amount < 0, "negative")
        .when(ratio > max_ratio, "too_high")
        .when(ratio < 1 / max_ratio, "too_low")
    )
    with_expected = priced.withColumn("expected_amount", expected_amount).filter(
        col("expected_amount") != 0
    )
    discrepancies = with_expected.withColumns(
        {"ratio": ratio, "finding": discrepancy_type}
    ).dropna(subset="finding")
    return attach_holder(discrepancies, tables).select(
        *TRADE_IDENTITY,
        "txn_currency",
        "base_currency",
        "settlement_amount",
        "expected_amount",
        "ratio",
        "finding",
    )
