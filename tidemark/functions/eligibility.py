"""Predicates that determine whether a ledger row is an eligible trade."""

from __future__ import annotations

import operator
from functools import reduce

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, lit, when

from tidemark.functions.dates import in_period
from tidemark.functions.text import contains_any
from tidemark.settings import Period, Scenario

# Remark keywords that identify bookings not initiated by the holder, and the abbreviation for SIDEPOCKET.
EXCLUDED_REMARK_WORDS = ("DIVIDEND", "MIGRAT", "SIDEPOCKET")
SIDE_POCKET_MARKER = "SP"

# The allotted_flag of a completed trade, and the ref_type codes that are never monitored.
ALLOTTED = "Y"
REVERSAL = "RE"
EXCLUDED_REF_TYPES = (REVERSAL, "41")


def has_date(period: Period | None) -> Column:
    return in_period("trade_date", period) if period else col("trade_date").isNotNull()


def has_type(scenario: Scenario) -> Column:
    return col("txn_type").isin(*scenario.types)


def has_allowed_subtype(scenario: Scenario) -> Column:
    """Check that the subtype is null or allowed by the scenario for the row's transaction type."""
    subtype = col("txn_subtype")
    excluded = [
        (col("txn_type") == code) & subtype.isin(*subtypes)
        for code, subtypes in scenario.excluded_subtypes.items()
    ]
    return subtype.isNull() | ~reduce(operator.or_, excluded)


def is_allotted() -> Column:
    return col("allotted_flag") == ALLOTTED


def has_allowed_ref_type() -> Column:
    return col("ref_type").isNull() | ~col("ref_type").isin(*EXCLUDED_REF_TYPES)


def has_excluded_word() -> Column:
    return contains_any(col("remarks"), EXCLUDED_REMARK_WORDS)


def has_side_pocket_marker(ignore_case: bool) -> Column:
    return contains_any(col("remarks"), [SIDE_POCKET_MARKER], ignore_case)


def is_eligible(scenario: Scenario, period: Period | None) -> Column:
    """Combine all eligibility checks. The remarks search is the most expensive, so it runs last, once if possible."""
    base_filter = (
        has_date(period)
        & has_type(scenario)
        & has_allowed_subtype(scenario)
        & is_allotted()
        & has_allowed_ref_type()
    )
    if scenario.marker_ignores_case:
        return base_filter & ~contains_any(
            col("remarks"), [*EXCLUDED_REMARK_WORDS, SIDE_POCKET_MARKER]
        )
    return (
        base_filter & ~has_side_pocket_marker(ignore_case=False) & ~has_excluded_word()
    )


def exclusion_reason(scenario: Scenario) -> Column:
    """Return the reason code of the first failed check, or "eligible". No date range filter is applied."""
    checks = {
        "no_date": has_date(None),
        "type": has_type(scenario),
        "subtype": has_allowed_subtype(scenario),
        "not_allotted": is_allotted(),
        "ref_type": has_allowed_ref_type(),
        "remarks_word": ~has_excluded_word(),
        "remarks_sp": ~has_side_pocket_marker(ignore_case=False),
        "remarks_sp_other_case": ~has_side_pocket_marker(scenario.marker_ignores_case),
    }
    failures = [
        when(~passed.eqNullSafe(True), reason) for reason, passed in checks.items()
    ]
    return coalesce(*failures, lit("eligible"))
