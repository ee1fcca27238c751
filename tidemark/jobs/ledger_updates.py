"""Jobs that update a stored ledger: corrections by transaction ID and upserts of incoming batches."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, lit

from tidemark.functions.dates import month_key
from tidemark.operators import corrections as correcting
from tidemark.operators.frames import nullify_non_finite
from tidemark.operators.joins import find_hot_keys
from tidemark.session import get_config_bytes, run_concurrently
from tidemark.sources.buckets import BucketSpec
from tidemark.sources.folders import Folder
from tidemark.sources.register import Register
from tidemark.sources.schemas import TABLES
from tidemark.sources.scratch import materialize, materialized, scratch_folder
from tidemark.sources.stored_table import StoredTable

# Each bucket is split into one file per month, so it is sized to span several input partitions.
_PARTITIONS_PER_BUCKET = 8


def get_corrected_table(folder: Folder) -> StoredTable:
    """Return the ledger copy, partitioned by trade month, in which each row tracks its applied correction."""
    return StoredTable(folder, month_key("trade_date"))


def choose_transaction_buckets(register: Register) -> BucketSpec:
    """Choose txn_id buckets based on ledger size, or one bucket per shuffle partition if the size is unknown."""
    spark = register.spark
    size_bytes = register.size(["ledger"])
    estimated_buckets = size_bytes / (
        _PARTITIONS_PER_BUCKET
        * get_config_bytes(spark, "spark.sql.files.maxPartitionBytes")
    )
    bucket_count = (
        int(spark.conf.get("spark.sql.shuffle.partitions"))
        if math.isinf(size_bytes)
        else math.floor(estimated_buckets) + 1
    )
    hot_keys = (
        find_hot_keys(register["ledger"], ["txn_id"])["txn_id"]
        if bucket_count > 1
        else []
    )
    return BucketSpec(
        "txn_id",
        min(
            bucket_count, int(spark.conf.get("spark.sql.sources.bucketing.maxBuckets"))
        ),
        hot_keys,
    )


def merge_corrections(table: StoredTable, corrections: DataFrame) -> None:
    """Update settlement amounts in a stored ledger, rewriting only the month partitions with a corrected trade.

    Corrections are shuffled to match the ledger's buckets, so one task reads, corrects and writes each bucket.
    """
    with materialized(
        correcting.select_top_corrections(corrections), "winners"
    ) as top_corrections:
        partitions = table.partitions_of(
            table.joined(top_corrections, "txn_id", "semi")
        )
        table.replace(
            partitions,
            correcting.apply_matched_corrections(
                table.joined(top_corrections, "txn_id", "left", partitions)
            ),
            in_place=True,
        )


def correct_stored_ledger(register: Register, folder: Folder) -> DataFrame:
    """Merge the register's corrections into the stored ledger, or write a corrected copy if none exists."""
    register.check(["ledger", "corrections"])
    table = get_corrected_table(folder)
    if table.exists():
        merge_corrections(table, register["corrections"])
    else:
        buckets = choose_transaction_buckets(register)
        corrected = correcting.correct_ledger(
            buckets.with_lanes(register["ledger"]), register["corrections"]
        )
        table.overwrite(corrected, buckets=buckets)
    return table.read()


def apply_field_corrections(register: Register, folder: Folder) -> DataFrame:
    """Write the ledger with reconciled corrections applied, and quarantine the rejected corrections."""
    register.check(["ledger", "corrections"])
    ledger = register["ledger"]
    corrections = register["corrections"]
    reconciled = materialize(correcting.reconcile_corrections(corrections), "agreed")
    corrected, _ = run_concurrently(
        register.spark,
        lambda: (folder / "ledger").overwrite_parquet(
            correcting.correct_fields(ledger, reconciled)
        ),
        lambda: (folder / "quarantine").overwrite_parquet(
            correcting.find_rejected_corrections(corrections, ledger, reconciled)
        ),
    )
    return corrected


def get_current_trade_table(folder: Folder) -> StoredTable:
    """Return the table with one row per transaction, partitioned by booking month.

    Amendments arrive soon after booking, so older partitions are rarely rewritten.
    """
    return StoredTable(folder, month_key("booked_at"))


def upsert_delivery(table: StoredTable, delivery: DataFrame) -> None:
    """Upsert a batch of ledger rows, keeping the latest versions. Batches may arrive out of order or be replayed.

    Only the month partitions that contain another version of an incoming transaction are rewritten.
    """
    partitions = table.partitions_holding(delivery, ["txn_id"])
    table.replace(
        partitions,
        correcting.get_latest_versions(
            table.read_with(partitions, nullify_non_finite(delivery))
        ),
    )


def filter_by_booking_year(ledger: DataFrame, year: int | None) -> DataFrame:
    """Return rows booked in ``year`` (null ``booked_at`` if None), using a range filter for predicate pushdown."""
    if year is None:
        return ledger.filter(isnull("booked_at"))
    start, end = (lit(f"{y:04}-01-01").cast("timestamp_ntz") for y in (year, year + 1))
    return ledger.filter((col("booked_at") >= start) & (col("booked_at") < end))


def corrected_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored ledger with all settlement amount corrections applied and corrected rows flagged."""
    stored = correct_stored_ledger(
        Register.from_folder(spark, data_dir), scratch_folder(spark, "ledger")
    )
    return stored.select(*TABLES["ledger"], "corrected")


def field_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each ledger row's amount and units after field-level corrections, rejecting conflicting ones."""
    stored = apply_field_corrections(
        Register.from_folder(spark, data_dir), scratch_folder(spark, "ledger")
    )
    return stored.select("txn_id", *correcting.CORRECTED_FIELDS, "outcome")


def ledger_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the ledger one booking year at a time and return the latest version of each transaction."""
    ledger = Register.from_folder(spark, data_dir).having("ledger", "booked_at")
    table = get_current_trade_table(scratch_folder(spark, "trades"))
    years = [row[0] for row in ledger.select(F.year("booked_at")).distinct().collect()]
    for year in sorted(years, key=lambda y: y or 0) or [None]:
        upsert_delivery(table, filter_by_booking_year(ledger, year))
    return table.read()
