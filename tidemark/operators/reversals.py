"""Match reversals to the trades they cancel. The eligibility filter drops reversals but keeps the original trades."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, desc, greatest, isnull, lag, lit

from tidemark.functions.eligibility import REVERSAL, has_type, is_allotted
from tidemark.operators.eligibility import TRADE_IDENTITY
from tidemark.operators.frames import nullify_non_finite, union_all
from tidemark.operators.joins import lookup
from tidemark.operators.prefix_sums import with_prefix_sum
from tidemark.settings import Scenario

# Deduplication key: ledger rows that match on these columns are duplicates of the same booking.
BOOKING_KEYS = (*TRADE_IDENTITY, "settlement_amount", "txn_currency")

# Join key between a reversal and its original trade, after negating the reversal's amount.
_MATCH_KEYS = ("holder_id", "fund_id", "txn_type", "txn_currency", "amount")


def select_reversals(ledger: DataFrame, scenario: Scenario) -> DataFrame:
    """Return the allotted reversals for the scenario's transaction types, deduplicated by booking."""
    reversals = ledger.filter(
        (col("ref_type") == REVERSAL) & is_allotted() & has_type(scenario)
    )
    return nullify_non_finite(reversals.select(*BOOKING_KEYS)).distinct()


def match_reversals(reversals: DataFrame, trades: DataFrame) -> DataFrame:
    """Add the ``original_txn_id`` and ``original_date`` of the trade each reversal cancels, or nulls if unmatched.

    In date and txn_id order, each reversal cancels the latest uncancelled trade of the opposite amount on or before its
    date. Trades with the same match key thus form a stack, and a reversal pops the trade pushed at the current depth.
    Depths are computed as prefix sums, and each depth has at most one push and one pop per day, so no single task has
    to process an entire stack, regardless of its size.
    """
    reversal_events = reversals.dropna().withColumns(
        {"amount": -col("settlement_amount"), "step": lit(-1)}
    )
    originals = trades.filter(col("settlement_amount") > 0).select(*BOOKING_KEYS)
    originals = originals.withColumns(
        {"amount": col("settlement_amount"), "step": lit(1)}
    )
    events = (
        lookup(
            originals,
            reversal_events.select(*_MATCH_KEYS).distinct(),
            _MATCH_KEYS,
            "semi",
        )
        .distinct()
        .unionByName(reversal_events)
    )

    sort_cols = ["trade_date", desc("step")]
    with_depth = with_prefix_sum(
        events, _MATCH_KEYS, [*sort_cols, "txn_id"], col("step")
    )
    depth_window = Window.partitionBy(
        *_MATCH_KEYS, col("offset") + greatest("step", lit(0))
    ).orderBy(*sort_cols)
    original_cols = {"original_txn_id": "txn_id", "original_date": "trade_date"}
    matched = with_depth.withColumns(
        {name: lag(column).over(depth_window) for name, column in original_cols.items()}
    )

    incomplete = reversals.filter(greatest(*map(isnull, BOOKING_KEYS)))
    return union_all(
        [
            matched.filter(col("step") < 0).select(*BOOKING_KEYS, *original_cols),
            incomplete,
        ]
    )


def exclude_reversed_trades(
    trades: DataFrame, matched_reversals: DataFrame
) -> DataFrame:
    """Remove trades cancelled by a reversal, including any duplicates of those trades."""
    original_cols = {
        "txn_id": col("original_txn_id"),
        "trade_date": col("original_date"),
    }
    cancelled = matched_reversals.dropna().withColumns(
        {**original_cols, "settlement_amount": -col("settlement_amount")}
    )
    return lookup(trades, cancelled.select(*BOOKING_KEYS), BOOKING_KEYS, "anti")
