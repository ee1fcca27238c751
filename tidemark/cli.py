"""Monitor investment-fund trades for changes in behaviour."""

from __future__ import annotations

import inspect
import json
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import date, timedelta
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from tidemark.jobs import (
    frequency,
    history,
    ingest,
    ledger_updates,
    pseudonyms,
    reversals,
)
from tidemark.jobs.alert_tables import AlertTable
from tidemark.jobs.monitoring import STAGES, MonitoringRun
from tidemark.learning import anomalies, clusters, tailoring, trade_size, triage
from tidemark.plans import (
    behaviour,
    blind_spots,
    casework,
    controls,
    estimates,
    segments,
    valuation,
    what_if,
)
from tidemark.plans.monitor import Monitor
from tidemark.session import build_session
from tidemark.settings import ALL, CIB, DEFAULTS, Period, Settings
from tidemark.sources.database import Database, open_register
from tidemark.sources.folders import Folder
from tidemark.sources.register import Register, schemas_with_rating
from tidemark.sources.stored_table import Step
from tidemark.streaming.behaviour import (
    AlertsStream,
    DailyActivityStream,
    SegmentsStream,
)
from tidemark.streaming.feeds import read_feed
from tidemark.streaming.prices import DailyNavStream
from tidemark.streaming.trades import (
    CorrectionsStream,
    UniqueTradesStream,
    ValuedTradesStream,
    trades_and_corrections,
)

SCENARIOS = {scenario.name: scenario for scenario in (ALL, CIB)}
STREAMS = (
    "valued-trades",
    "unique-trades",
    "daily-activity",
    "segments",
    "alerts",
    "corrections",
    "daily-nav",
)

_REPORT_MODULES = (
    *(
        valuation,
        segments,
        behaviour,
        blind_spots,
        controls,
        casework,
        what_if,
        estimates,
    ),
    *(anomalies, clusters, tailoring, trade_size, triage),
)
REPORTS: dict[str, Callable[..., DataFrame]] = {
    name: function
    for module in _REPORT_MODULES
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
}


class Commands:
    """One method per command. Its docstring is the command's help."""

    def __init__(self, spark: SparkSession, args: Namespace) -> None:
        self.spark = spark
        self.args = args
        self.output = Folder(spark, args.output)
        self.settings = Settings(
            args.segmentation_end,
            args.calibration_end,
            args.detection_end,
            rating_column=args.rating_column,
        )

    def run(self) -> None:
        """Segment, calibrate and detect, skipping the stages that are finished with the same settings."""
        print("stages run:", ", ".join(self._run().run(self.args.stop_after)) or "none")

    def segment(self) -> None:
        """Save holder profiles and segments."""
        self._run().segmentation()

    def calibrate(self) -> None:
        """Save thresholds for the saved segments."""
        self._run().calibration()

    def detect(self) -> None:
        """Save alerts under the saved segments and thresholds."""
        self._run().detection()

    def value(self) -> None:
        """Save a snapshot of a period's valued trades."""
        self._run().snapshot(SCENARIOS[self.args.scenario], self._period()).write(
            in_buckets=self.args.in_buckets
        )

    def refresh(self) -> None:
        """Merge a delivery of new ledger rows into a snapshot or, without a delivery, all corrections."""
        snapshot = self._run().snapshot(SCENARIOS[self.args.scenario], self._period())
        if not snapshot.table.exists():
            raise SystemExit(
                "there is no snapshot of this scenario and period; make it with the value command"
            )
        if self.args.delivery:
            delivery = Register.from_folder(
                self.spark,
                self.args.delivery,
                timestamp_dates=self.args.timestamp_dates,
            )
            snapshot.add_trades(delivery["ledger"], Step(f"delivery {delivery.origin}"))
        else:
            snapshot.apply_corrections(snapshot.monitor.register["corrections"])

    def daily(self) -> None:
        """Merge the alerts of a day, and of any unfinished day before it, into the lasting alert table."""
        run = self._run()
        day = self.args.day
        since = self.args.since
        table = AlertTable(run.saved_monitor(), self.output / "alert_table")
        detected_until = run.detected_until()
        if detected_until:
            table.start_from(run.outputs.read_by_metric("alerts"))
        table.run_daily(
            day,
            since or (detected_until + timedelta(days=1) if detected_until else day),
        )
        if since:
            table.catch_up(Period(since, day))

    def backfill(self) -> None:
        """Detect on every day of a period with complete lookbacks, resuming after a stop."""
        table = AlertTable(self._run().saved_monitor(), self.output / "backfill")
        table.backfill(self._period(), restart=self.args.restart)

    def frequency(self) -> None:
        """Calibrate and detect on the number of trades."""
        monitor = self._monitor()
        folder = self.output / "frequency"
        frequency.calibrate_frequency(monitor, folder)
        frequency.detect_frequency(monitor, folder)

    def history(self) -> None:
        """Extend the dated histories of segments and thresholds."""
        monitor = self._monitor()
        history.extend_segment_history(
            monitor, self.output / "segment_history", self.args.dates
        )
        history.write_threshold_versions(
            monitor, self.output / "threshold_history", self.args.dates
        )

    def correct(self) -> None:
        """Apply the corrections to a stored copy of the ledger."""
        if self.args.by_field:
            ledger_updates.apply_field_corrections(
                self._register(), self.output / "field_corrections"
            )
        else:
            ledger_updates.correct_stored_ledger(
                self._register(), self.output / "corrected_ledger"
            )

    def upsert(self) -> None:
        """Merge the input's ledger, as one delivery, into the table of current transactions."""
        table = ledger_updates.get_current_trade_table(self.output / "current_trades")
        ledger_updates.upsert_delivery(
            table, self._register().having("ledger", "booked_at")
        )

    def reversals(self) -> None:
        """Match reversals to the trades that they cancel, and save the trades that still stand."""
        reversals.cancel_reversed_trades(self._register(), self.output / "reversals")

    def pseudonymise(self) -> None:
        """Copy the register into an empty output folder, with pseudonyms and without free text."""
        secret = (
            Path(self.args.secret_file).read_text(encoding="utf-8").removesuffix("\n")
        )
        pseudonyms.copy_with_pseudonyms(self._input(), self.output, secret)

    def validate(self) -> None:
        """Check the source tables and quarantine the failing rows."""
        ingest.validate_sources(self._register(), self.output / "validation")

    def extract(self) -> None:
        """Copy a period's eligible trades out of the database."""
        ingest.extract_trades(
            self._database(),
            SCENARIOS[self.args.scenario],
            self._period(),
            self.output / "extract",
        )

    def load_csv(self) -> None:
        """Load a CSV dump of the ledger, given as the input, and quarantine the unreadable records."""
        ingest.load_ledger_dump(self._input(), self.output / "csv_load")

    def report(self) -> None:
        """Save one of the reports or model results as Parquet."""
        function = REPORTS[self.args.name]
        options = (
            {"settings": self.settings}
            if "settings" in inspect.signature(function).parameters
            else {}
        )
        (self.output / f"reports/{self.args.name}").overwrite_parquet(
            function(self.spark, self._input(), **options)
        )

    def stream(self) -> None:
        """Keep a table current from a folder of arriving Parquet files."""
        name, settings = self.args.name, self.settings
        folder = self.output / f"streams/{name}"
        feed = read_feed(
            self.spark,
            self.args.feed,
            "fund_prices" if name == "daily-nav" else "ledger",
        )
        match name:
            case "valued-trades":
                job = ValuedTradesStream(
                    self._monitor(), folder, ALL, settings.segmentation_period
                )
            case "unique-trades":
                job = UniqueTradesStream(folder)
            case "daily-activity":
                period = settings.history(settings.monitored_year)
                job = DailyActivityStream(self._run().saved_monitor(), folder, period)
            case "segments":
                job = SegmentsStream(self._monitor(), folder)
            case "alerts":
                job = AlertsStream(self._run().saved_monitor(), folder)
            case "corrections":
                job = CorrectionsStream(folder)
                path = _require_option(self.args.correction_feed, "--correction-feed")
                feed = trades_and_corrections(
                    feed, read_feed(self.spark, path, "corrections")
                )
            case _:
                job = DailyNavStream(folder)
        job.start(feed, self.args.every).awaitTermination()

    def _input(self) -> str:
        return _require_option(self.args.input, "--input")

    def _database(self) -> Database:
        return Database(
            **json.loads(
                Path(_require_option(self.args.database, "--database")).read_text()
            )
        )

    def _register(self) -> Register:
        schemas = schemas_with_rating(self.settings.rating_column)
        if not self.args.database:
            return Register.from_folder(
                self.spark, self._input(), schemas, self.args.timestamp_dates
            )
        ends = (
            self.settings.segmentation_end,
            self.settings.calibration_end,
            self.settings.detection_end,
        )
        loaded = Period(Period.year_ending(min(ends)).first, max(ends))
        return open_register(self.spark, self._database(), loaded, schemas)

    def _monitor(self) -> Monitor:
        return Monitor(self._register(), self.settings)

    def _run(self) -> MonitoringRun:
        return MonitoringRun(self._monitor(), self.output)

    def _period(self) -> Period:
        return Period(self.args.first, self.args.last)


def _require_option(value: str | None, option: str) -> str:
    if value is None:
        raise SystemExit(f"this command needs {option}")
    return value


def build_parser() -> ArgumentParser:
    day = {"type": date.fromisoformat, "metavar": "DATE"}
    common = ArgumentParser(add_help=False)
    source = common.add_mutually_exclusive_group()
    source.add_argument(
        "--input",
        metavar="FOLDER",
        help="folder with one <table>.parquet per source table",
    )
    source.add_argument(
        "--database",
        metavar="FILE",
        help="JSON file with the url and options of a JDBC connection",
    )
    common.add_argument(
        "--output",
        metavar="FOLDER",
        required=True,
        help="folder for everything that is saved",
    )
    for stage in STAGES:
        default = getattr(DEFAULTS, f"{stage}_end")
        common.add_argument(
            f"--{stage}-end",
            **day,
            default=default,
            help=f"last day of {stage} (default {default})",
        )
    common.add_argument(
        "--rating-column",
        default=DEFAULTS.rating_column,
        help="holder_info column with the risk rating",
    )
    common.add_argument(
        "--timestamp-dates",
        action="store_true",
        help="take dates that the files store as timestamps as their days",
    )

    parser = ArgumentParser(prog="tidemark", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    def command(method: Callable[[Commands], None]) -> ArgumentParser:
        name = method.__name__.replace("_", "-")
        summary = method.__doc__
        subparser = commands.add_parser(
            name, parents=[common], help=summary, description=summary
        )
        subparser.set_defaults(method=method)
        return subparser

    command(Commands.run).add_argument("--stop-after", choices=STAGES)
    for method in (
        Commands.segment,
        Commands.calibrate,
        Commands.detect,
        Commands.frequency,
    ):
        command(method)
    for method in (
        Commands.value,
        Commands.refresh,
        Commands.extract,
        Commands.backfill,
    ):
        over_period = command(method)
        over_period.add_argument("--first", **day, required=True)
        over_period.add_argument("--last", **day, required=True)
        if method is Commands.backfill:
            over_period.add_argument(
                "--restart",
                action="store_true",
                help="discard what earlier backfills found",
            )
        else:
            over_period.add_argument("--scenario", choices=SCENARIOS, required=True)
        if method is Commands.value:
            over_period.add_argument(
                "--in-buckets",
                action="store_true",
                help="make later corrections cheaper",
            )
        if method is Commands.refresh:
            over_period.add_argument(
                "--delivery",
                metavar="FOLDER",
                help="folder with the new rows as ledger.parquet",
            )
    daily = command(Commands.daily)
    daily.add_argument("--day", **day, required=True)
    daily.add_argument(
        "--since",
        **day,
        help="start here, not after the saved detection; unfinished days are resumed",
    )
    command(Commands.history).add_argument("--dates", **day, nargs="+", required=True)
    command(Commands.correct).add_argument(
        "--by-field", action="store_true", help="correct units too; refuse conflicts"
    )
    for method in (
        Commands.upsert,
        Commands.reversals,
        Commands.validate,
        Commands.load_csv,
    ):
        command(method)
    command(Commands.pseudonymise).add_argument(
        "--secret-file",
        metavar="FILE",
        required=True,
        help="holds the secret, which a command line would show",
    )
    command(Commands.report).add_argument(
        "name", choices=sorted(REPORTS), metavar="NAME", help=", ".join(sorted(REPORTS))
    )
    stream = command(Commands.stream)
    stream.add_argument("name", choices=STREAMS)
    stream.add_argument(
        "--feed",
        metavar="FOLDER",
        required=True,
        help="where ledger rows, or price quotes, arrive",
    )
    stream.add_argument(
        "--correction-feed", metavar="FOLDER", help="where corrections arrive"
    )
    stream.add_argument(
        "--every",
        metavar="INTERVAL",
        help='such as "5 minutes"; by default, stop once the feed is empty',
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    args = build_parser().parse_args(argv)
    args.method(Commands(build_session(), args))
