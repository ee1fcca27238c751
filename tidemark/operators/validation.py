"""Data quality checks for source table issues that cause trades to be dropped, duplicated or left unvalued."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    greatest,
    lit,
    struct,
    to_json,
    xxhash64,
)

from tidemark.operators.dimensions import get_current_funds
from tidemark.operators.frames import cross_join_values, union_all
from tidemark.operators.joins import find_unmatched_keys
from tidemark.operators.prefilter import filter_by_keys
from tidemark.operators.quotes import is_valid_quote
from tidemark.sources.scratch import materialize

_COMMON_CHECKS = ("missing_key", "repeated_row")
CHECKS = {
    "ledger": (*_COMMON_CHECKS, "unknown_holder", "unknown_fund", "repeated_key"),
    "holders": _COMMON_CHECKS,
    "holder_info": (*_COMMON_CHECKS, "unknown_holder", "repeated_key"),
    "funds": (*_COMMON_CHECKS, "repeated_key"),
    "pricing_rules": (*_COMMON_CHECKS, "unknown_fund"),
    "minimum_rules": (*_COMMON_CHECKS, "unknown_fund"),
    "fund_prices": (*_COMMON_CHECKS, "bad_quote", "unknown_fund"),
    "fx_rates": (*_COMMON_CHECKS, "bad_quote"),
}

# Valuation join keys. A row with a null in any of these that its table has will not match in the joins.
_JOIN_COLUMNS = (
    "holder_id",
    "fund_id",
    "txn_type",
    "currency",
    "pair_currency",
    "trade_date",
    "effective_date",
    "rule_date",
)
_QUOTE_COLUMNS = {"fund_prices": "nav", "fx_rates": "buy_rate"}


def find_violations(tables: Mapping[str, DataFrame], table_name: str) -> DataFrame:
    """Return one row per distinct source row and failed check, with the ``record`` as JSON and its failure count.

    The checks run on keys and hashes, so only the few flagged rows are shuffled with all their columns.
    """
    columns = tables[table_name].columns
    candidates = union_all(
        _find_candidate_violations(check, table_name, tables).withColumn(
            "check_name", lit(check)
        )
        for check in CHECKS[table_name]
    )
    first_occurrence_offset = (col("check_name") == "repeated_row").cast("int")
    counts = candidates.groupBy("check_name", *columns).agg(
        (count("*") - first_occurrence_offset).alias("failed_rows")
    )
    violations = counts.filter(col("failed_rows") > 0)
    record = to_json(struct(*columns), {"ignoreNullFields": "false"})
    return violations.select(
        lit(table_name).alias("table_name"),
        "check_name",
        "failed_rows",
        record.alias("record"),
    )


def _find_candidate_violations(
    check: str, table_name: str, tables: Mapping[str, DataFrame]
) -> DataFrame:
    """Return the rows that fail a check.

    For "repeated_row", return all rows that share a hash. The caller's aggregation rules out hash collisions.
    """
    table = tables[table_name]
    match check:
        case "missing_key":
            null_checks = [
                col(column).isNull()
                for column in _JOIN_COLUMNS
                if column in table.columns
            ]
            return table.filter(greatest(*null_checks, lit(False)))
        case "repeated_row":
            return _find_duplicate_key_rows(
                table.withColumn("row_hash", xxhash64(*table.columns)), "row_hash"
            ).drop("row_hash")
        case "bad_quote":
            return table.filter(
                ~is_valid_quote(_QUOTE_COLUMNS[table_name]).eqNullSafe(True)
            )
        case "unknown_holder":
            return _find_orphan_rows(table, tables["holders"], "holder_id")
        case "unknown_fund":
            return _find_orphan_rows(
                table, get_current_funds(tables["funds"]), "fund_id"
            )
        case "repeated_key":
            return _find_duplicate_key_rows(
                table.filter(col("is_latest") == 1) if table_name == "funds" else table,
                table.columns[0],
            )
    raise ValueError(f"unknown check {check}")


def _find_orphan_rows(df: DataFrame, dimension: DataFrame, key: str) -> DataFrame:
    """Return the rows whose ``key`` is missing from ``dimension``.

    The wide rows are joined to the unmatched keys, which are usually few, rather than to all dimension keys.
    """
    return filter_by_keys(
        df, materialize(find_unmatched_keys(df, dimension, key), "unknown"), [key]
    )


def _find_duplicate_key_rows(df: DataFrame, key: str) -> DataFrame:
    duplicate_keys = (
        df.groupBy(key).agg(count("*").alias("sharers")).filter(col("sharers") > 1)
    )
    return filter_by_keys(df, materialize(duplicate_keys.select(key), "shared"), [key])


def summarise_violations(
    tables: Mapping[str, DataFrame], violations: DataFrame
) -> DataFrame:
    """Return the total and failed row counts for each table and check."""
    row_counts = union_all(
        cross_join_values(
            tables[table_name].agg(count("*").alias("row_count")),
            table_name=[table_name],
            check_name=checks,
        )
        for table_name, checks in CHECKS.items()
    )
    return (
        union_all([row_counts, violations.drop("record")])
        .groupBy("table_name", "check_name")
        .agg(
            F.max("row_count").alias("row_count"),
            coalesce(F.sum("failed_rows"), lit(0)).alias("failed_rows"),
        )
    )
