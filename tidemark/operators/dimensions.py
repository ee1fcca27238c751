"""Holder and fund dimensions from the register.

The register does not enforce unique keys. A holder may have several info rows, a fund may have several current
versions, and rules may share a date. Each duplicate fans out the trades joined to it.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    last,
    lit,
    max_by,
    rank,
    struct,
    when,
)

from tidemark.functions.labels import qual_segment
from tidemark.operators.frames import nullify_non_finite, cross_join_values, union_all
from tidemark.operators.joins import lookup
from tidemark.settings import DEFAULT_RATING

RULE_KEY = ("fund_id", "txn_type")


def describe_holders(
    holders: DataFrame, holder_info: DataFrame, rating_column: str = "risk_rating"
) -> DataFrame:
    """Return the qualitative segment and risk rating of each registered holder, once per info row.

    The left join is written as an inner join plus an anti join. With a single left join, Spark could not split
    the skewed info rows of a hot holder.
    """
    segmented = _with_qual_segment(holders)
    with_info = lookup(
        holder_info.select("holder_id", _rating_or_default(rating_column)),
        segmented,
        ["holder_id"],
        "inner",
    )
    without_info = segmented.join(
        holder_info.select("holder_id").distinct(), "holder_id", "anti"
    )
    return without_info.withColumn("risk_rating", lit(DEFAULT_RATING)).unionByName(
        with_info
    )


def count_holder_ratings(
    holders: DataFrame, holder_info: DataFrame, rating_column: str = "risk_rating"
) -> DataFrame:
    """Return the distinct rows of ``describe_holders``, with their occurrence counts in ``copies``."""
    rating_counts = holder_info.groupBy(
        "holder_id", _rating_or_default(rating_column)
    ).agg(count("*").alias("copies"))
    joined = _with_qual_segment(holders).join(rating_counts, "holder_id", "left")
    return joined.fillna({"risk_rating": DEFAULT_RATING, "copies": 1})


def _with_qual_segment(holders: DataFrame) -> DataFrame:
    return holders.select(
        "holder_id", qual_segment(col("holder_type")).alias("qual_segment")
    )


def _rating_or_default(column: str) -> Column:
    return coalesce(col(column), lit(DEFAULT_RATING)).alias("risk_rating")


def get_current_funds(funds: DataFrame) -> DataFrame:
    """Return the base currency of each fund version flagged as the latest."""
    return funds.filter(col("is_latest") == 1).select("fund_id", "base_currency")


def filter_applicable_rules(rules: DataFrame) -> DataFrame:
    """Drop rules with a null key or date, which cannot match a trade, and replace non-finite values with null."""
    return nullify_non_finite(rules.dropna(subset=[*RULE_KEY, "rule_date"]))


def get_latest_rules(rules: DataFrame) -> DataFrame:
    """Return all rules with the latest rule date per fund and trade type, even if that date is in the future."""
    newest_first = Window.partitionBy(*RULE_KEY).orderBy(desc("rule_date"))
    ranked = filter_applicable_rules(rules).withColumn(
        "_age", rank().over(newest_first)
    )
    return ranked.filter(col("_age") == 1).drop("_age", "rule_date")


def join_latest_rules(pricing_rules: DataFrame, minimum_rules: DataFrame) -> DataFrame:
    """Combine the latest pricing and minimum rules with a full outer join, keeping unmatched rules."""
    return get_latest_rules(pricing_rules).join(
        get_latest_rules(minimum_rules), list(RULE_KEY), "full"
    )


def fund_terms(
    funds: DataFrame,
    pricing_rules: DataFrame,
    minimum_rules: DataFrame,
    types: Sequence[str],
) -> DataFrame:
    """Combine the base currency and latest rules per fund and trade type, so trades need only one join."""
    currencies = cross_join_values(
        get_current_funds(funds).dropna(subset="fund_id"), txn_type=types
    )
    return currencies.join(
        join_latest_rules(pricing_rules, minimum_rules), list(RULE_KEY), "full"
    )


def count_repeated_terms(
    funds: DataFrame,
    pricing_rules: DataFrame,
    minimum_rules: DataFrame,
    cash_types: Sequence[str],
) -> DataFrame:
    """Return the few duplicate keys in ``fund_terms``, with their row counts in ``copies``.

    Fund versions are counted for ``cash_types`` only. A transfer's value depends on each version's currency,
    so transfers must be joined to the individual versions.
    """
    versions = cross_join_values(
        get_current_funds(funds), txn_type=cash_types
    ).withColumn("rule_date", lit(date(1970, 1, 1)))
    tables = {"versions": versions, "pricing": pricing_rules, "minimum": minimum_rules}
    combined = union_all(
        table.select(*RULE_KEY, "rule_date", lit(1).alias(name))
        for name, table in tables.items()
    )
    counts_by_date = (
        filter_applicable_rules(combined)
        .groupBy(*RULE_KEY, "rule_date")
        .agg(*[F.sum(name).alias(name) for name in tables])
    )
    latest_counts = [
        coalesce(max_by(name, when(col(name).isNotNull(), col("rule_date"))), lit(1))
        for name in tables
    ]
    return (
        counts_by_date.groupBy(*RULE_KEY)
        .agg(math.prod(latest_counts).alias("copies"))
        .filter(col("copies") > 1)
    )


def attach_effective_rules(
    trades: DataFrame, pricing_rules: DataFrame, minimum_rules: DataFrame
) -> DataFrame:
    """As-of join each trade to one pricing and one minimum rule, breaking date ties by the greatest values.

    Rules are forward-filled over a timeline in which trades are deduplicated to one row per key and day.
    The result is then equi-joined back to the trades.
    """
    effective_date = col("rule_date").alias("trade_date")
    pricing = struct(col("rule_date").alias("pricing_rule_date"), "price_frequency")
    minimum = struct(
        col("rule_date").alias("minimum_rule_date"), "min_amount", "min_units"
    )
    timeline = union_all(
        [
            trades.select(*RULE_KEY, "trade_date").distinct(),
            filter_applicable_rules(pricing_rules)
            .groupBy(*RULE_KEY, effective_date)
            .agg(F.max(pricing).alias("pricing")),
            filter_applicable_rules(minimum_rules)
            .groupBy(*RULE_KEY, effective_date)
            .agg(F.max(minimum).alias("minimum")),
        ]
    )
    fill_window = Window.partitionBy(*RULE_KEY).orderBy("trade_date")
    forward_filled = timeline.select(
        *RULE_KEY,
        "trade_date",
        (col("pricing").isNull() & col("minimum").isNull()).alias("traded"),
        *[
            last(rule, ignorenulls=True).over(fill_window).alias(f"{rule}_in_force")
            for rule in ("pricing", "minimum")
        ],
    )
    effective_rules = forward_filled.filter("traded").select(
        *RULE_KEY, "trade_date", "pricing_in_force.*", "minimum_in_force.*"
    )
    return lookup(trades, effective_rules, [*RULE_KEY, "trade_date"])
