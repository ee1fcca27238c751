"""Valuation job: persists valued trades as a snapshot that later runs reuse and update incrementally."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, to_date, when

from tidemark.functions.dates import month_key, in_period
from tidemark.functions.valuation import cash_value, is_transfer
from tidemark.jobs.ledger_updates import choose_transaction_buckets
from tidemark.operators.corrections import (
    null_correction_columns,
    apply_matched_corrections,
    select_top_corrections,
)
from tidemark.operators.valuation import VALUED_COLUMNS
from tidemark.plans.monitor import Monitor
from tidemark.settings import ALL, DEFAULTS, Period, Scenario, Settings
from tidemark.sources.buckets import BucketSpec
from tidemark.sources.folders import Folder
from tidemark.sources.scratch import materialized, scratch_folder
from tidemark.sources.stored_table import Step, StoredTable


class Snapshot:
    """Valued trades for one scenario and period, stored under an output folder and partitioned by trade month.

    Each row also stores its rate and the correction applied to it, so it can be corrected without reading the ledger.
    """

    _STORED = (*VALUED_COLUMNS, "rate", "correction_rank", "correction_id")

    def __init__(
        self, monitor: Monitor, output: Folder, scenario: Scenario, period: Period
    ) -> None:
        self.monitor = monitor
        self.scenario = scenario
        self.period = period
        self.table = StoredTable(
            output / f"snapshots/{scenario.name}_{period}", month_key("trade_date")
        )
        self._made = Step(
            f"rated {monitor.register.origin} as {scenario} by {monitor.settings.rating_column}"
        )

    def write(self, ledger: DataFrame | None = None, in_buckets: bool = False) -> None:
        """Value ``ledger`` (the register's ledger by default) and overwrite any existing snapshot.

        With ``in_buckets``, the table is bucketed by transaction so corrections can be applied without shuffling it.
        The trade-off is that every appended batch writes a file to each bucket.
        """
        buckets = (
            choose_transaction_buckets(self.monitor.register) if in_buckets else None
        )
        self.table.overwrite(self._value(ledger, buckets), self._made, buckets)

    def ensure(self) -> Snapshot:
        """Write the snapshot unless a complete one from the same register and settings exists."""
        if not self.table.has_taken(self._made):
            self.write()
        return self

    def read(self, dates: Period | None = None) -> DataFrame:
        """Read the snapshot. If ``dates`` is given, filter to that range and scan only its month partitions."""
        if dates is None:
            return self.table.read().select(*VALUED_COLUMNS)
        months = [month.first.isoformat()[:7] for month in dates.split(months=1)]
        return (
            self.table.read(months)
            .filter(in_period("trade_date", dates))
            .select(*VALUED_COLUMNS)
        )

    def add_trades(self, batch: DataFrame, idempotency_key: Step) -> None:
        """Append newly booked ledger rows with any trade date. Identical rows are distinct trades, so the batch is
        identified by its ``idempotency_key`` and appended only once."""
        self.table.append(self._value(batch, self.table.buckets()), idempotency_key)

    def apply_corrections(self, corrections: DataFrame) -> None:
        """Apply corrections to stored purchases and redemptions, rewriting only the affected month partitions.

        No rows are inserted or deleted. Corrections are idempotent and may arrive in any order, but must be
        reapplied for trades that are appended later.
        """
        with materialized(
            select_top_corrections(corrections), "winners"
        ) as top_corrections:
            months = self.table.partitions_of(
                self.table.joined(top_corrections, "txn_id", "semi")
            )
            placeholders = {
                "settlement_amount": lit(None).cast("double"),
                "corrected": lit(False),
            }
            trades = apply_matched_corrections(
                self.table.joined(
                    top_corrections, "txn_id", "left", months
                ).withColumns(placeholders)
            )
            amount = when(col("corrected") & ~is_transfer(), cash_value()).otherwise(
                col("amount_usd")
            )
            self.table.replace(
                months,
                trades.withColumn("amount_usd", amount).drop(*placeholders),
                in_place=True,
            )

    def _value(self, ledger: DataFrame | None, buckets: BucketSpec | None) -> DataFrame:
        valued = self.monitor.valued(self.scenario, self.period, ledger)
        records = valued.withColumns(null_correction_columns()).select(*self._STORED)
        return buckets.with_lanes(records) if buckets else records


def import_register(
    export_dir: str,
    output: Folder,
    rating_column: str = DEFAULTS.rating_column,
    timestamp_dates: bool = False,
    scenario: Scenario = ALL,
    period: Period = DEFAULTS.segmentation_period,
) -> DataFrame:
    """Value and snapshot a register export in its source schema. The export may have its own rating column, omit
    columns that valuation does not use and, with ``timestamp_dates``, store dates as timestamps.
    """
    monitor = Monitor.from_folder(
        output.spark, export_dir, Settings(rating_column=rating_column), timestamp_dates
    )
    snapshot = Snapshot(monitor, output, scenario, period)
    snapshot.write()
    return snapshot.read()


def _create_scratch_snapshot(
    spark: SparkSession, data_dir: str, scenario: Scenario, period: Period
) -> Snapshot:
    return Snapshot(
        Monitor.from_folder(spark, data_dir),
        scratch_folder(spark, "output"),
        scenario,
        period,
    )


def valued_trades(
    spark: SparkSession,
    data_dir: str,
    scenario: Scenario = ALL,
    period: Period = DEFAULTS.segmentation_period,
) -> DataFrame:
    """Value a period's eligible trades in USD, save them as a snapshot and return it."""
    snapshot = _create_scratch_snapshot(spark, data_dir, scenario, period)
    snapshot.write()
    return snapshot.read()


def snapshot_slice(
    spark: SparkSession,
    data_dir: str,
    dates: Period = Period(date(2017, 3, 16), date(2017, 4, 15)),
) -> DataFrame:
    """Read a date range from the segmentation year's saved snapshot without revaluing the trades."""
    return (
        _create_scratch_snapshot(spark, data_dir, ALL, DEFAULTS.segmentation_period)
        .ensure()
        .read(dates)
    )


def snapshot_refresh(
    spark: SparkSession, data_dir: str, cutoff_date: date = date(2017, 12, 1)
) -> DataFrame:
    """Snapshot trades booked before ``cutoff_date``, then append later bookings and apply all corrections."""
    snapshot = _create_scratch_snapshot(
        spark, data_dir, ALL, DEFAULTS.segmentation_period
    )
    register = snapshot.monitor.register
    ledger = register.having("ledger", "booked_at")
    corrections = register["corrections"]
    booked_later = (to_date("booked_at") >= cutoff_date).eqNullSafe(True)
    snapshot.write(ledger.filter(~booked_later), in_buckets=True)
    snapshot.add_trades(ledger.filter(booked_later), Step(f"booked from {cutoff_date}"))
    snapshot.apply_corrections(corrections)
    return snapshot.read()
