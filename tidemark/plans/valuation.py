"""Reports on valuation inputs, the valuation audit trail, and fallback methods for unvalued trades.

Unless stated otherwise, reports use the segmentation period and scenario, which includes all trade types.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidemark.operators import cross_rates, dimensions, quotes, transfers, valuation
from tidemark.operators.eligibility import TRADE_COLUMNS, select_trades
from tidemark.plans.valuer import TradeValuer
from tidemark.settings import DEFAULTS, Period, Scenario, Settings
from tidemark.sources.register import Register, schemas_with_rating


def _segmentation_scope(settings: Settings) -> tuple[Scenario, Period]:
    return settings.segmentation_scenario, settings.segmentation_period


def eligible_trades(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Filter the ledger to eligible trades by date, type, subtype, allotment, ref_type and remarks."""
    ledger = Register.from_folder(spark, data_dir)["ledger"]
    return select_trades(ledger, *_segmentation_scope(settings)).select(*TRADE_COLUMNS)


def holder_dimension(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return every registered holder with a qualitative segment and the risk rating from the configured column."""
    register = Register.from_folder(
        spark, data_dir, schemas_with_rating(settings.rating_column)
    )
    holder_info = register.having("holder_info", settings.rating_column)
    return dimensions.describe_holders(
        register["holders"], holder_info, settings.rating_column
    )


def current_funds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the base currency of every fund version flagged as the latest."""
    return dimensions.get_current_funds(Register.from_folder(spark, data_dir)["funds"])


def fund_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest pricing rule and the latest minimum rule for each fund and trade type."""
    register = Register.from_folder(spark, data_dir)
    return dimensions.join_latest_rules(
        register["pricing_rules"], register["minimum_rules"]
    )


def daily_nav(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Forward-fill each fund's daily NAV from its first quote to its last quote on or before the period end."""
    spans = quotes.nav_spans(
        Register.from_folder(spark, data_dir)["fund_prices"],
        settings.segmentation_period,
    )
    return quotes.explode_intervals_to_days(spans).select(
        "fund_id", "effective_date", "nav"
    )


def daily_fx(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Forward-fill each currency's daily USD rate from its first quote to its last on or before the period end."""
    return quotes.daily_rates(
        Register.from_folder(spark, data_dir)["fx_rates"], settings.segmentation_period
    )


def valuation_factors(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each valued trade with the units, NAV and FX rates used to value it, plus the quote dates."""
    valuer = TradeValuer.from_folder(spark, data_dir, settings)
    tables = valuer.valuation_tables(*_segmentation_scope(settings))
    return valuation.select_valuation_factors(
        valuation.value_trades(
            valuer.trades(*_segmentation_scope(settings)), tables, nav_for_all=True
        )
    )


def unvalued_trades(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return eligible trades excluded from comparison because they have no USD value, with the missing input."""
    return valuation.explain_unvalued(
        TradeValuer.from_folder(spark, data_dir, settings).valued(
            *_segmentation_scope(settings)
        )
    )


def carried_quote_valuation(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Value trades using quotes forward-filled past the end of each series, and report the quote age."""
    valuer = TradeValuer.from_folder(spark, data_dir, settings)
    tables = valuer.valuation_tables(*_segmentation_scope(settings), carry=True)
    return valuation.compare_carried_valuation(
        valuation.value_trades(valuer.trades(*_segmentation_scope(settings)), tables)
    )


def below_minimum_trades(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return trades below their fund's minimum amount or minimum units."""
    valuer = TradeValuer.from_folder(spark, data_dir, settings)
    return valuation.find_below_minimum(
        valuer.valued(*_segmentation_scope(settings)),
        valuer.rates(settings.segmentation_period),
    )


def settlement_reconciliation(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    limit: float = 1.5,
    period: Period | None = None,
) -> DataFrame:
    """Flag settlement amounts that are missing or inconsistent with units and NAV, by default in the whole ledger."""
    valuer = TradeValuer.from_folder(spark, data_dir, settings)
    scope = settings.monitoring_scenario, period or valuer.whole_period
    return valuation.reconcile_settlements(
        valuer.trades(*scope), valuer.valuation_tables(*scope), limit
    )


def rules_in_force(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """As-of join every eligible trade to the rules effective on its trade date, rather than the latest rules."""
    register = Register.from_folder(spark, data_dir).check(
        ["ledger", "pricing_rules", "minimum_rules"]
    )
    trades = select_trades(register["ledger"], settings.segmentation_scenario)
    trades = trades.select("txn_id", *dimensions.RULE_KEY, "trade_date")
    return dimensions.attach_effective_rules(
        trades, register["pricing_rules"], register["minimum_rules"]
    )


def cross_rate_valuation(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Use cross rates to value purchases and redemptions in currencies with no direct USD rate."""
    register = Register.from_folder(spark, data_dir)
    period = settings.segmentation_period
    trades = select_trades(register["ledger"], settings.monitoring_scenario, period)
    direct_rates = quotes.clip_intervals(
        quotes.rate_spans(register["fx_rates"], period), period
    )
    usd_paths = cross_rates.find_shortest_usd_paths(
        cross_rates.build_daily_pair_rates(register["fx_rates"], period)
    )
    valued_trades = cross_rates.value_by_cross_rate(trades, direct_rates, usd_paths)
    return valued_trades.select(
        "txn_id",
        "holder_id",
        "trade_date",
        "txn_currency",
        "hops",
        "cross_rate",
        "amount_usd",
    )


def transfer_values(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Match transfer legs across the whole ledger and value each matched pair once."""
    valuer = TradeValuer.from_folder(spark, data_dir, settings)
    period = valuer.whole_period
    pairs = transfers.pair_transfers(
        valuer.trades(settings.segmentation_scenario, period)
    )
    return transfers.value_transfers(
        pairs, valuer.register["funds"], valuer.navs(period), valuer.rates(period)
    )


def transfer_groups(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Group holders into connected components of the transfer graph, so they can be investigated together."""
    return transfers.group_holders(transfer_values(spark, data_dir, settings))
