"""USD cross rates for currencies that have no direct USD quote."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, min_by

from tidemark.functions.text import ascii_upper
from tidemark.operators.frames import union_all
from tidemark.operators.joins import lookup
from tidemark.operators.quotes import (
    USD,
    clip_intervals,
    explode_intervals_to_days,
    build_quote_intervals,
    filter_valid_quotes,
)
from tidemark.operators.valuation import attach_rate
from tidemark.settings import Period
from tidemark.sources.scratch import materialize

_PAIR_KEY = ("currency", "pair_currency")
_CURRENCY_DAY_KEY = ["currency", "effective_date"]


def build_daily_pair_rates(fx_rates: DataFrame, period: Period) -> DataFrame:
    """Return each currency pair's ``buy_rate`` for every day of the period between its first and last quote."""
    quotes = fx_rates.withColumn("pair_currency", ascii_upper("pair_currency"))
    intervals = build_quote_intervals(
        filter_valid_quotes(quotes, _PAIR_KEY, "buy_rate", period.last),
        _PAIR_KEY,
        "buy_rate",
    )
    return explode_intervals_to_days(clip_intervals(intervals, period)).drop(
        "quoted_on"
    )


def find_shortest_usd_paths(pair_rates: DataFrame) -> DataFrame:
    """Return the ``hops`` and ``cross_rate`` of the shortest conversion path to USD for each currency and day.

    Runs a breadth-first search from USD for all days at once. Each currency is visited once, through the visited
    currency with the smallest code, so the search terminates on cycles and never enumerates alternative paths.
    """
    pair_rates = materialize(pair_rates.filter(col("currency") != USD), "pairs")
    direct_rates = pair_rates.filter(col("pair_currency") == USD)
    levels = [
        direct_rates.select(
            *_CURRENCY_DAY_KEY,
            lit(1).alias("hops"),
            col("buy_rate").alias("cross_rate"),
        )
    ]
    while not levels[-1].isEmpty():
        frontier = levels[-1].withColumnRenamed("currency", "pair_currency")
        candidates = pair_rates.join(
            frontier, ["pair_currency", "effective_date"]
        ).join(union_all(levels), _CURRENCY_DAY_KEY, "anti")
        next_level = candidates.groupBy(*_CURRENCY_DAY_KEY).agg(
            (F.min("hops") + 1).alias("hops"),
            min_by(col("buy_rate") * col("cross_rate"), "pair_currency").alias(
                "cross_rate"
            ),
        )
        levels.append(materialize(next_level, "chains"))
    return union_all(levels)


def value_by_cross_rate(
    trades: DataFrame, rates: DataFrame, usd_paths: DataFrame
) -> DataFrame:
    """Return cash trades with no direct USD rate on their trade date, valued at a cross rate where available."""
    unquoted_trades = attach_rate(
        trades.dropna(subset="txn_currency"), rates, "txn_currency"
    ).filter(col("rate").isNull())
    cross_rates = usd_paths.withColumnsRenamed(
        {"currency": "txn_currency", "effective_date": "trade_date"}
    )
    joined = lookup(unquoted_trades, cross_rates, ["txn_currency", "trade_date"])
    return joined.withColumn("amount_usd", col("settlement_amount") * col("cross_rate"))
