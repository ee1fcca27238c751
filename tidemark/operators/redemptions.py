"""Match redemptions to purchases in last-in, first-out (LIFO) order."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    collect_list,
    greatest,
    inline,
    least,
    lit,
    struct,
    try_divide,
    unix_date,
    when,
)

from tidemark.functions.limbs import SUM_TYPE
from tidemark.functions.money import ExactSum, to_dollars, to_scaled_ticks
from tidemark.functions.valuation import effective_units
from tidemark.operators.activity import count_required_limbs
from tidemark.settings import HOLDING, PURCHASE, REDEMPTION


def find_quick_redemptions(
    trades: DataFrame, max_days: int, share_threshold: float
) -> DataFrame:
    """Return daily purchases whose redeemed share exceeds ``share_threshold`` within ``max_days``, using LIFO.

    Under LIFO, redemptions apply to a purchase only to the extent that they exceed later purchases. Each purchase thus
    needs only its own look-ahead window: the redeemed quantity is the peak cumulative excess, capped at the purchase.
    """
    units = ExactSum.of(
        to_scaled_ticks(effective_units()),
        count_required_limbs(trades, effective_units()),
    )

    def sum_units(txn_type: str, prefix: str) -> list[Column]:
        total = units.map(
            lambda limb: coalesce(
                F.sum(when(col("txn_type") == txn_type, limb)), lit(0)
            )
        )
        return total.aliased(prefix)

    daily_totals = trades.dropna(subset=list(HOLDING)).groupBy(*HOLDING, "trade_date")
    daily_totals = daily_totals.agg(
        *sum_units(PURCHASE, "bought"), *sum_units(REDEMPTION, "sold")
    )
    bought = ExactSum.held_in(daily_totals, "bought")
    sold = ExactSum.held_in(daily_totals, "sold")

    net_outflow = (sold - bought).aliased("net")
    lookahead_window = (
        Window.partitionBy(*HOLDING)
        .orderBy(unix_date("trade_date"))
        .rangeBetween(0, max_days)
    )
    purchases = daily_totals.withColumns(
        {
            "purchased": bought.scaled(),
            "following": collect_list(struct("trade_date", *net_outflow)).over(
                lookahead_window
            ),
            "any_sold": F.max(sold.scaled()).over(lookahead_window) > 0,
        }
    )

    def build_state(net: ExactSum, redeemed: Column, day: Column) -> Column:
        return struct(
            *net.map(lambda limb: limb.cast(SUM_TYPE)).aliased("net"),
            redeemed.alias("used"),
            day.alias("day"),
        )

    def update_state(acc: Column, day: Column) -> Column:
        net = ExactSum(tuple(acc[name] + day[name] for name in units.columns("net")))
        redeemed = greatest(acc["used"], least(net.scaled(), col("purchased")))
        return build_state(
            net,
            redeemed,
            when(redeemed > acc["used"], day["trade_date"]).otherwise(acc["day"]),
        )

    # The first day's outflow is net of the purchase itself, so seed the accumulator with the purchase to offset it.
    final_state = aggregate(
        "following", build_state(bought, lit(0.0), col("trade_date")), update_state
    )
    matched = purchases.filter((col("purchased") > 0) & col("any_sold")).select(
        "*", inline(array(final_state))
    )
    return matched.select(
        *HOLDING,
        col("trade_date").alias("purchase_date"),
        to_dollars(col("purchased")).alias("purchased_units"),
        to_dollars(col("used")).alias("redeemed_units"),
        try_divide("used", "purchased").alias("redeemed_share"),
        col("day").alias("last_redeemed_on"),
    ).filter(col("redeemed_share") > share_threshold)
