"""Job that excludes reversed trades from monitoring."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import isnull

from tidemark.operators.eligibility import select_trades
from tidemark.operators.reversals import (
    BOOKING_KEYS,
    match_reversals,
    select_reversals,
    exclude_reversed_trades,
)
from tidemark.session import run_concurrently
from tidemark.settings import CIB, Scenario
from tidemark.sources.folders import Folder
from tidemark.sources.register import Register
from tidemark.sources.scratch import materialized, scratch_folder


def cancel_reversed_trades(
    register: Register, folder: Folder, scenario: Scenario = CIB
) -> DataFrame:
    """Match reversals to trades and return the matches.

    Overwrites three outputs under ``folder``: ``matches``, ``standing`` (trades that were not reversed) and
    ``quarantine`` (unmatched reversals).
    """
    trades = select_trades(register["ledger"], scenario)
    with materialized(
        select_reversals(register["ledger"], scenario), "reversals"
    ) as reversals:
        matches = (folder / "matches").overwrite_parquet(
            match_reversals(reversals, trades)
        )
    run_concurrently(
        register.spark,
        lambda: (folder / "standing").overwrite_parquet(
            exclude_reversed_trades(trades, matches)
        ),
        lambda: (folder / "quarantine").overwrite_parquet(
            matches.filter(isnull("original_txn_id")).select(*BOOKING_KEYS)
        ),
    )
    return matches


def reversal_matching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every purchase or redemption reversal with the trade it cancels, if any."""
    return cancel_reversed_trades(
        Register.from_folder(spark, data_dir), scratch_folder(spark, "reversals")
    )
