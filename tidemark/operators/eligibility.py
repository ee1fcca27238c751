"""Filter the ledger to eligible trades."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct

from tidemark.functions.dates import month_key
from tidemark.functions.eligibility import exclusion_reason, is_eligible
from tidemark.operators.frames import nullify_non_finite
from tidemark.settings import Period, Scenario

TRADE_IDENTITY = ("txn_id", "holder_id", "fund_id", "trade_date", "txn_type")
TRADE_COLUMNS = (
    *TRADE_IDENTITY,
    "settlement_amount",
    "txn_currency",
    "units_confirmed",
    "units_allotted",
)


def select_trades(
    ledger: DataFrame, scenario: Scenario, period: Period | None = None
) -> DataFrame:
    """Return eligible rows with all their columns, optionally limited to a period. Duplicates are kept."""
    return nullify_non_finite(ledger.filter(is_eligible(scenario, period)))


def ledger_period(ledger: DataFrame) -> Period | None:
    """Return the period from the ledger's first to its last trade date, or None if it has no dated rows."""
    min_date, max_date = ledger.agg(F.min("trade_date"), F.max("trade_date")).first()
    return Period(min_date, max_date) if min_date else None


def count_exclusions(ledger: DataFrame, scenario: Scenario) -> DataFrame:
    """Count rows and holders by month and first failed eligibility check. Row counts sum to the ledger total."""
    return ledger.groupBy(
        month_key("trade_date").alias("trade_month"),
        exclusion_reason(scenario).alias("reason"),
    ).agg(
        count("*").alias("row_count"), count_distinct("holder_id").alias("holder_count")
    )
