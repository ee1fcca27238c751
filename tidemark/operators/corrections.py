"""Ledger corrections and deduplication of transaction versions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    greatest,
    lit,
    row_number,
    struct,
    when,
    xxhash64,
)

from tidemark.functions.money import finite_or_null
from tidemark.functions.valuation import positive_or_null
from tidemark.operators.frames import nullify_non_finite
from tidemark.operators.joins import lookup
from tidemark.operators.prefilter import sparse_lookup
from tidemark.sources.scratch import materialize

# Numeric correction fields in ascending precedence. A correction is ranked by its last positive field.
CORRECTED_FIELDS = ("settlement_amount", "units_confirmed", "units_allotted")


def _correction_rank() -> Column:
    """Return the position (1-3) of a correction's last positive field, or null if it has none and is invalid."""
    return greatest(
        *[
            when(finite_or_null(name) > 0, rank)
            for rank, name in enumerate(CORRECTED_FIELDS, start=1)
        ]
    )


def _filter_valid_corrections(corrections: DataFrame) -> DataFrame:
    return nullify_non_finite(
        corrections.filter(col("txn_id").isNotNull() & _correction_rank().isNotNull())
    )


def build_correction_candidates(corrections: DataFrame) -> DataFrame:
    """Return each valid correction as a txn_id and a ``bid`` struct that sorts by rank, then correction id."""
    candidate = struct(
        _correction_rank().alias("correction_rank"),
        "correction_id",
        "settlement_amount",
    )
    return _filter_valid_corrections(corrections).select(
        "txn_id", candidate.alias("bid")
    )


def select_top_corrections(corrections: DataFrame) -> DataFrame:
    """Return the highest-precedence correction for each txn_id as ``winner``."""
    return (
        build_correction_candidates(corrections)
        .groupBy("txn_id")
        .agg(F.max("bid").alias("winner"))
    )


def add_correction_tracking(ledger: DataFrame) -> DataFrame:
    """Add columns that track each ledger row's original amount and applied correction."""
    tracking_columns = {
        "corrected": lit(False),
        "original_amount": col("settlement_amount"),
    }
    return nullify_non_finite(ledger).withColumns(
        tracking_columns | null_correction_columns()
    )


def null_correction_columns() -> dict[str, Column]:
    return {
        "correction_rank": lit(None).cast("int"),
        "correction_id": lit(None).cast("bigint"),
    }


def apply_corrections(
    tracked_ledger: DataFrame, top_corrections: DataFrame
) -> DataFrame:
    """Overwrite each row's settlement amount if its top correction outranks the one already applied.

    The new amount is used whatever its value. Applying correction batches is idempotent and order-independent.
    ``top_corrections`` must be materialized. Rows without a correction are not shuffled.
    """
    return apply_matched_corrections(
        sparse_lookup(tracked_ledger, txn_id=top_corrections)
    )


def apply_matched_corrections(matched: DataFrame) -> DataFrame:
    """Apply corrections to rows already joined to their ``winner``. See ``apply_corrections``."""
    incoming_precedence = struct("winner.correction_rank", "winner.correction_id")
    should_update = col("winner").isNotNull() & (
        incoming_precedence > struct("correction_rank", "correction_id")
    )
    updates = {
        name: when(should_update, col(f"winner.{name}")).otherwise(col(name))
        for name in ("settlement_amount", "correction_rank", "correction_id")
    }
    return matched.withColumns(
        {**updates, "corrected": col("corrected") | should_update}
    ).drop("winner")


def correct_ledger(ledger: DataFrame, corrections: DataFrame) -> DataFrame:
    return apply_corrections(
        add_correction_tracking(ledger),
        materialize(select_top_corrections(corrections), "winners"),
    )


def reconcile_corrections(corrections: DataFrame) -> DataFrame:
    """Return the ``outcome`` for each txn_id with valid corrections, and the ``agreed`` values if they all match."""
    values = struct(*CORRECTED_FIELDS)
    all_equal = F.min(values) == F.max(values)
    return (
        _filter_valid_corrections(corrections)
        .groupBy("txn_id")
        .agg(
            when(all_equal, F.max(values)).alias("agreed"),
            when(all_equal, "corrected").otherwise("conflict").alias("outcome"),
        )
    )


def correct_fields(ledger: DataFrame, reconciled: DataFrame) -> DataFrame:
    """Overwrite each field for which the reconciled correction has a positive value, and add the ``outcome``."""
    updates = {
        name: coalesce(positive_or_null(f"agreed.{name}"), col(name))
        for name in CORRECTED_FIELDS
    }
    matched = lookup(nullify_non_finite(ledger), reconciled, ["txn_id"])
    return matched.withColumns(updates).fillna({"outcome": "untouched"}).drop("agreed")


def find_rejected_corrections(
    corrections: DataFrame, ledger: DataFrame, reconciled: DataFrame
) -> DataFrame:
    """Return the raw corrections that ``correct_fields`` does not apply, each with a rejection ``reason``."""
    ledger_outcomes = lookup(
        ledger.select("txn_id"),
        reconciled.select("txn_id", "outcome"),
        ["txn_id"],
        "inner",
    ).distinct()
    reason = (
        when(_correction_rank().isNull(), "no_positive_value")
        .when(col("outcome").isNull(), "unknown_transaction")
        .when(col("outcome") == "conflict", "conflict")
    )
    return (
        lookup(corrections, ledger_outcomes, ["txn_id"])
        .withColumn("reason", reason)
        .dropna(subset="reason")
        .drop("outcome")
    )


def get_latest_versions(ledger: DataFrame) -> DataFrame:
    """Deduplicate to the latest booked row per txn_id, breaking ties by the other columns in order, descending.

    Spark pushes the rank limit into each task, so an id with many versions is pruned before the shuffle.
    """
    tiebreakers = [
        name for name in ledger.columns if name not in ("txn_id", "booked_at")
    ]
    newest_first = Window.partitionBy(xxhash64("txn_id"), "txn_id").orderBy(
        *map(desc, ["booked_at", *tiebreakers])
    )
    return (
        ledger.withColumn("_age", row_number().over(newest_first))
        .filter(col("_age") == 1)
        .drop("_age")
    )
