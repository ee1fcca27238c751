"""Daily and backfill detection jobs that merge into persistent alert tables without duplicating existing alerts."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from datetime import date, timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tidemark.functions.dates import month_key
from tidemark.jobs.monitoring import create_scratch_run
from tidemark.operators.activity import sum_activity
from tidemark.operators.alerts import MONITORING_KEY, alert_columns, merge_alerts
from tidemark.operators.frames import content_hash
from tidemark.operators.thresholds import THRESHOLD_COLUMNS
from tidemark.plans.monitor import Monitor
from tidemark.session import iter_concurrent_results
from tidemark.settings import DEFAULTS, HOLDING, Period, Settings
from tidemark.sources.folders import Folder, TemporaryFolder
from tidemark.sources.schemas import ALERTS_SCHEMA, to_ddl
from tidemark.sources.scratch import scratch_folder
from tidemark.sources.stored_table import Step, StoredTable

_DAILY_START_FILE = "daily_start.json"


class StaleTableError(ValueError):
    """Raised when a job tries to resume a table that was built from different inputs."""


class AlertTable:
    """Alerts partitioned by the month in which they were first raised.

    Detection runs are independent, so several are computed concurrently. They are merged sequentially, in
    order and exactly once: an interrupted job resumes from the first unmerged run.
    """

    def __init__(self, monitor: Monitor, folder: Folder) -> None:
        self.monitor = monitor
        self.table = StoredTable(folder, month_key("first_as_of"))

    def read(self) -> DataFrame:
        return self.table.read()

    def start_from(self, alerts: DataFrame) -> None:
        """Seed a new table with previously raised alerts. No-op if the table already exists."""
        if not self.table.exists():
            self.table.overwrite(alerts.select(alert_columns()))

    def detect(self, *periods: Period) -> None:
        """Run detection for each period, using the year of trades and quotes ending on its last day."""
        self._merge_runs(
            "detected",
            periods,
            lambda period: self.monitor.monitored_activity(
                Period.year_ending(period.last)
            ),
        )

    def catch_up(self, period: Period) -> None:
        """Run daily detection for each day in ``period``."""
        self.detect(*period.single_days())

    def run_daily(self, run_date: date, start_date: date) -> None:
        """Run daily detection for ``run_date`` and any earlier dates that have not completed.

        The first call persists ``start_date`` as the start of the daily runs. Later calls catch up from that date.
        """
        folder = self.table.folder
        if not folder.contains(_DAILY_START_FILE):
            folder.create_json(_DAILY_START_FILE, start_date.isoformat())
        self.catch_up(
            Period(
                min(date.fromisoformat(folder.read_json(_DAILY_START_FILE)), run_date),
                run_date,
            )
        )

    def backfill(
        self, period: Period, months_per_step: int = 6, restart: bool = False
    ) -> None:
        """Backfill ``period`` with full lookback windows, in batches of ``months_per_step`` months.

        Trades are valued once and persisted as daily activity, which all batches and resumed runs reuse. Raises
        ``StaleTableError`` if the table was built from a different register, settings, segments or thresholds.
        ``restart`` truncates the table and revalues the trades; it is also required after the register changes in place.
        """
        inputs_key = Step(f"basis: {self._basis()}")
        if self.table.exists() and not (restart or self.table.has_taken(inputs_key)):
            raise StaleTableError(
                f"{self.table.folder} holds alerts of other inputs; restart or use another folder"
            )
        if restart or not self.table.exists():
            empty_alerts = self.monitor.spark.read.schema(
                to_ddl({"metric": "string", **ALERTS_SCHEMA})
            ).parquet()
            self.table.overwrite(
                empty_alerts, inputs_key._replace(number=self.table.version_number())
            )

        history = self.monitor.settings.history(period)
        activity = StoredTable(
            self.table.folder
            / f"activity/{self.table.last_taken(inputs_key.name)}_{history}"
        )
        if not activity.exists():
            activity.overwrite(
                sum_activity(
                    self.monitor.monitored_activity(history), [*HOLDING, "trade_date"]
                )
            )
        self._merge_runs(
            f"backfilled from {history}",
            period.split(months_per_step),
            lambda _: activity.read(),
        )

    def _basis(self) -> str:
        monitor = self.monitor
        settings = self.monitor.settings
        rules = (
            settings.monitoring_scenario,
            settings.windows,
            settings.rating_column,
            settings.risk_tiers,
        )
        tables = (
            monitor.segments.select("holder_id", "quant_segment"),
            monitor.thresholds.select(*THRESHOLD_COLUMNS),
        )
        return "; ".join(
            map(str, (monitor.register.origin, *rules, *map(content_hash, tables)))
        )

    def _merge_runs(
        self,
        key_prefix: str,
        periods: Sequence[Period],
        load_activity: Callable[[Period], DataFrame],
    ) -> None:
        def stage_alerts(period: Period) -> tuple[TemporaryFolder, DataFrame]:
            alerts = self.monitor.alerts(
                self.monitor.compare(load_activity(period), period)
            )
            scratch = scratch_folder(self.monitor.spark, "alerts")
            return scratch, scratch.overwrite_parquet(alerts)

        idempotency_keys = {
            period: Step(f"{key_prefix}: {period}") for period in periods
        }
        pending = [
            period
            for period, key in idempotency_keys.items()
            if not self.table.has_taken(key)
        ]
        results = iter_concurrent_results(
            self.monitor.spark, [partial(stage_alerts, period) for period in pending]
        )
        for period, (scratch, alerts) in zip(pending, results):
            partitions = self.table.partitions_holding(alerts, MONITORING_KEY)
            self.table.replace(
                partitions,
                merge_alerts(self.table.read_with(partitions, alerts)),
                idempotency_keys[period],
            )
            scratch.discard()


def daily_alert_merge(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    day_count: int = 3,
) -> DataFrame:
    """Run the standard detection, then daily runs for the next ``day_count`` days, and return the alert table."""
    run = create_scratch_run(spark, data_dir, settings).prepare()
    alert_table = AlertTable(run.saved_monitor(), run.output / "alert_table")
    daily_period = Period.days_ending(
        settings.detection_end + timedelta(days=day_count), day_count
    )
    alert_table.detect(settings.detection_days, *daily_period.single_days())
    return alert_table.read()


def year_alert_backfill(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Backfill and return alerts for every day of the monitored year, with full lookback windows."""
    run = create_scratch_run(spark, data_dir, settings).prepare()
    alert_table = AlertTable(run.saved_monitor(), run.output / "backfill")
    alert_table.backfill(settings.monitored_year)
    return alert_table.read()
