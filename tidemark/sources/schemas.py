"""Schemas for the register's tables and the monitor's CSV outputs."""

from __future__ import annotations

from collections.abc import Mapping

Columns = Mapping[str, str]

TABLES: dict[str, Columns] = {
    "ledger": {
        "txn_id": "string",
        "holder_id": "string",
        "fund_id": "string",
        "trade_date": "date",
        "txn_type": "string",
        "txn_subtype": "string",
        "settlement_amount": "double",
        "txn_currency": "string",
        "units_confirmed": "double",
        "units_allotted": "double",
        "remarks": "string",
        "allotted_flag": "string",
        "ref_type": "string",
        "booked_at": "timestamp_ntz",
    },
    "holders": {"holder_id": "string", "holder_type": "string"},
    "holder_info": {
        "holder_id": "string",
        "risk_rating": "string",
        "proposed_rating": "string",
    },
    "funds": {"fund_id": "string", "base_currency": "string", "is_latest": "int"},
    "pricing_rules": {
        "fund_id": "string",
        "txn_type": "string",
        "rule_date": "date",
        "price_frequency": "string",
    },
    "minimum_rules": {
        "fund_id": "string",
        "txn_type": "string",
        "rule_date": "date",
        "min_amount": "double",
        "min_units": "double",
    },
    "fund_prices": {"fund_id": "string", "effective_date": "date", "nav": "double"},
    "fx_rates": {
        "currency": "string",
        "pair_currency": "string",
        "effective_date": "date",
        "buy_rate": "double",
    },
    "corrections": {
        "correction_id": "bigint",
        "txn_id": "string",
        "settlement_amount": "double",
        "units_confirmed": "double",
        "units_allotted": "double",
        "received_at": "timestamp_ntz",
    },
    "case_reviews": {
        "review_id": "bigint",
        "holder_id": "string",
        "fund_id": "string",
        "activity_date": "date",
        "suspicious": "int",
    },
}

# Columns that a table may omit. The few jobs that use them must request them explicitly.
OPTIONAL_COLUMNS = frozenset(
    {"booked_at", "received_at", "risk_rating", "proposed_rating"}
)

# The eight input tables required for valuation.
SOURCE_TABLES = (
    "ledger",
    "holders",
    "holder_info",
    "funds",
    "pricing_rules",
    "minimum_rules",
    "fund_prices",
    "fx_rates",
)

PROFILES_SCHEMA: Columns = {
    "holder_id": "string",
    "qual_segment": "string",
    "total_amount": "double",
    "trade_count": "bigint",
    "trade_days": "bigint",
    "avg_daily_amount": "double",
    "avg_daily_count": "double",
}
HOLDER_SEGMENTS_SCHEMA: Columns = {"holder_id": "string", "quant_segment": "string"}
THRESHOLDS_SCHEMA: Columns = {
    "qual_segment": "string",
    "quant_segment": "string",
    "percentile": "double",
    "threshold": "double",
}
ALERTS_SCHEMA: Columns = {
    "qual_segment": "string",
    "quant_segment": "string",
    "risk_rating": "string",
    "holder_id": "string",
    "fund_id": "string",
    "first_as_of": "date",
    "last_as_of": "date",
    "trigger_value": "double",
    "lookback_value": "double",
    "increase": "double",
}
FREQUENCY_ALERTS_SCHEMA: Columns = {
    "qual_segment": "string",
    "quant_segment": "string",
    "risk_rating": "string",
    "holder_id": "string",
    "fund_id": "string",
    "first_as_of": "date",
    "last_as_of": "date",
    "trigger_count": "bigint",
    "usual_count": "double",
    "increase": "double",
    "threshold": "double",
}


class SchemaError(ValueError):
    """Raised when a declared column is missing or has the wrong type."""


def to_ddl(columns: Columns) -> str:
    return ", ".join(f"`{name}` {data_type}" for name, data_type in columns.items())


def resolve_columns(table_name: str, expected: Columns, actual: Columns) -> Columns:
    """Validate and return the expected columns, dropping optional ones that are missing or have the wrong type."""
    resolved = {
        name: dtype
        for name, dtype in expected.items()
        if name not in OPTIONAL_COLUMNS or actual.get(name) == dtype
    }
    require_columns(table_name, resolved, actual)
    return resolved


def require_columns(table_name: str, expected: Columns, actual: Columns) -> None:
    """Raise SchemaError if an expected column is missing or has the wrong type. Extra columns are allowed."""
    errors = [
        (
            f"{name} is {actual[name]}, not {data_type}"
            if name in actual
            else f"{name} is missing"
        )
        for name, data_type in expected.items()
        if actual.get(name) != data_type
    ]
    if errors:
        raise SchemaError(f"table {table_name}: " + "; ".join(errors))
