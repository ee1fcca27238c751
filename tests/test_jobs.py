"""Test batch job outputs, recovery after interruption, and idempotency."""

import json
import math
from dataclasses import replace
from datetime import datetime
from pathlib import Path

import pytest

from tests.builders import day, create_dataframe, trade, write_register
from tests.comparing import (
    assert_matches_sql,
    assert_same_rows,
    get_query_plan,
    to_sorted_rows,
)
from tests.stopping import stopped_before_publishing
from tidemark import ALL, Monitor, Period, Register
from tidemark.cli import REPORTS, main
from tidemark.jobs import history, ledger_updates, results_sql
from tidemark.jobs.alert_tables import AlertTable
from tidemark.jobs.monitoring import MonitoringRun
from tidemark.jobs.snapshots import Snapshot
from tidemark.operators.corrections import add_correction_tracking
from tidemark.settings import DEFAULTS
from tidemark.sources.folders import Folder
from tidemark.sources.schemas import THRESHOLDS_SCHEMA
from tidemark.sources.stored_table import Step, StoredTable

YEAR = DEFAULTS.segmentation_period


def get_file_mtimes(folder: Folder) -> dict[Path, int]:
    return {file: file.stat().st_mtime_ns for file in Path(folder.path).rglob("*")}


@pytest.fixture(scope="module")
def finished(spark, awkward_dir, tmp_path_factory) -> MonitoringRun:
    """Return a monitoring run that was interrupted while writing a thresholds file, then resumed to completion."""
    output = Folder(spark, tmp_path_factory.mktemp("run"))
    with stopped_before_publishing("thresholds_peak"):
        main(["run", "--input", awkward_dir, "--output", output.path])
    run = MonitoringRun(Monitor.from_folder(spark, awkward_dir), output)
    assert run.run() == ["calibration", "detection"]
    return run


def test_resumed_run_writes_same_alerts_as_uninterrupted_run(finished, awkward_dir):
    assert_matches_sql(
        finished.outputs.read_by_metric("alerts"),
        results_sql.BEHAVIOUR_ALERTS_SQL,
        awkward_dir,
    )


def test_rerun_after_completion_is_noop(finished):
    mtimes_before = get_file_mtimes(finished.output)
    assert finished.run() == []
    assert get_file_mtimes(finished.output) == mtimes_before


def test_changed_settings_rerun_affected_and_downstream_stages(spark, tmp_path, output):
    register = Register.from_folder(
        spark, write_register(tmp_path / "in", ledger=[trade()], holders=[("H", None)])
    )
    assert MonitoringRun(Monitor(register), output).prepare().run() == ["detection"]
    new_settings = replace(DEFAULTS, calibration_end=day("2016-11-30"))
    assert MonitoringRun(Monitor(register, new_settings), output).run() == [
        "calibration",
        "detection",
    ]
    assert {
        file.read_text().count("\n")
        for file in Path(output.path).glob("alerts_*/*.csv")
    } == {1}


def test_duplicate_thresholds_in_edited_file_are_averaged_and_alert_once(
    spark, tmp_path, output
):
    ledger = [trade("2016-06-01", 100.0), trade("2017-01-10", 300.0)]
    data_dir = write_register(tmp_path / "in", ledger=ledger, holders=[("H", None)])
    header = ",".join(THRESHOLDS_SCHEMA)
    row_key = "Individual,S,0.75"
    files = {
        "segments": "holder_id,quant_segment\nH,S\n",
        "thresholds_avg": f"{header}\n{row_key},1.5\n{row_key},2.5\n",
        "thresholds_peak": f"{header}\n{row_key},2\n{row_key},4\n",
    }
    for name, content in files.items():
        Path(output.path, name).mkdir(parents=True)
        Path(output.path, name, "edited.csv").write_text(content)
        Path(output.path, name, "_SUCCESS").touch()
    main(["detect", "--input", data_dir, "--output", output.path])
    main(["daily", "--day", "2017-02-01", "--input", data_dir, "--output", output.path])
    alerts = (
        StoredTable(output / "alert_table")
        .read()
        .select("metric", "first_as_of", "last_as_of")
    )
    assert_same_rows(alerts, [("avg", day("2017-01-10"), day("2017-02-01"))])


def test_nothing_is_written_without_sources_or_saved_thresholds(
    spark, tmp_path, awkward_dir, output
):
    with pytest.raises(Exception, match="PATH_NOT_FOUND"):
        main(["run", "--input", str(tmp_path), "--output", output.path])
    with pytest.raises(FileNotFoundError):
        main(["detect", "--input", awkward_dir, "--output", output.path])
    assert output.names() == []


def test_interrupted_backfill_resumes_with_different_step_size(
    finished, awkward_dir, output
):
    with stopped_before_publishing(f"{output}/versions", after=2):
        AlertTable(finished.saved_monitor(), output).backfill(YEAR, months_per_step=5)
    table = AlertTable(finished.saved_monitor(), output)
    table.backfill(YEAR, months_per_step=7)
    assert_matches_sql(table.read(), results_sql.YEAR_ALERT_BACKFILL_SQL, awkward_dir)


def test_daily_runs_resume_from_first_unfinished_day(finished, awkward_dir, output):
    table = AlertTable(finished.saved_monitor(), output)
    period = Period(day("2017-02-01"), day("2017-02-03"))
    table.detect(DEFAULTS.detection_days)
    with stopped_before_publishing(after=1):
        table.catch_up(period)
    table.catch_up(period)
    table.detect(period.single_days()[0])
    assert len(list(Path(output.path).glob("versions/*.json"))) == 4
    assert_matches_sql(table.read(), results_sql.DAILY_ALERT_MERGE_SQL, awkward_dir)


def test_snapshot_is_reused_without_reading_sources(spark, finished, awkward_dir):
    def fail_on_read(name, columns):
        raise AssertionError(f"{name} was read")

    snapshot = Snapshot(
        Monitor(Register(spark, fail_on_read, awkward_dir)), finished.output, ALL, YEAR
    ).ensure()
    halves = [
        Period(day("2016-06-01"), day("2017-06-14")),
        Period(day("2017-06-15"), day("2018-03-01")),
    ]
    assert_same_rows(
        snapshot.read(halves[0]).union(snapshot.read(halves[1])), snapshot.read()
    )
    assert snapshot.read(DEFAULTS.calibration_period).isEmpty()
    assert (
        len(snapshot.read(Period(day("2017-03-16"), day("2017-04-15"))).inputFiles())
        == 2
    )
    with pytest.raises(AssertionError, match="was read"):
        Snapshot(
            Monitor(Register(spark, fail_on_read, "another register")),
            finished.output,
            ALL,
            YEAR,
        ).ensure()


def test_snapshot_updates_apply_exactly_once_when_interrupted_or_retried(
    spark, tmp_path, output
):
    initial_trades = [trade("2017-01-05", 1.0, txn_id="a"), trade("2017-06-05", 2.0)]
    late_trades = [trade("2017-02-05", 3.0, txn_id="a")] * 2
    monitor = Monitor.from_folder(
        spark, write_register(tmp_path / "in", ledger=initial_trades)
    )
    snapshot = Snapshot(monitor, output, ALL, YEAR).ensure()
    corrections = create_dataframe(spark, "corrections", [(1, "a", 9.0)])
    updates = [
        lambda: snapshot.add_trades(
            create_dataframe(spark, "ledger", late_trades), Step("late")
        ),
        lambda: snapshot.apply_corrections(corrections),
    ]
    for apply_update in updates:
        with stopped_before_publishing():
            apply_update()
        apply_update()
        apply_update()
    assert_same_rows(
        snapshot.read().select("amount_usd"), [(2.0,), (9.0,), (9.0,), (9.0,)]
    )


def test_highest_priority_correction_applies_regardless_of_batch_order(spark, output):
    table = ledger_updates.get_corrected_table(output)
    table.overwrite(
        add_correction_tracking(
            create_dataframe(
                spark, "ledger", [trade(txn_id=txn_id) for txn_id in "aabcd"]
            )
        )
    )
    high_priority = [
        (1, "a", None, 0.0, 3.0),
        (2, "b", 0.0, 3.0),
        (9, "c", 50.0),
        (4, "d", 0.0, math.nan, -1.0),
        (5, None, 1.0),
    ]
    low_priority = [
        (6, "a", 70.0, 5.0),
        (7, "b", 70.0),
        (8, "c", 70.0),
        (3, "unknown", 70.0),
    ]
    for batch in (high_priority, low_priority, high_priority):
        ledger_updates.merge_corrections(
            table, create_dataframe(spark, "corrections", batch)
        )
        assert_same_rows(
            table.read().select("txn_id", "settlement_amount", "corrected"),
            [
                ("a", None, True),
                ("a", None, True),
                ("b", 0.0, True),
                ("c", 50.0, True),
                ("d", 100.0, False),
            ],
        )


def test_initial_correction_run_writes_each_row_once_and_one_file_per_month(
    spark, awkward_dir, output, set_conf
):
    set_conf(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )
    corrected_df = ledger_updates.correct_stored_ledger(
        Register.from_folder(spark, awkward_dir), output
    )
    partitions = ledger_updates.get_corrected_table(output).partitions_of(corrected_df)
    assert (
        len(list(Path(output.path).rglob("*.parquet")))
        == len(corrected_df.inputFiles())
        == len(partitions)
    )


def test_booking_year_filter_is_pushed_down_as_range_predicate(spark, tmp_path):
    timestamps = [
        datetime(2016, 12, 31, 23, 59, 59, 999_999),
        datetime(2017, 1, 1),
        datetime.max,
        None,
    ]
    register = Register.from_folder(
        spark,
        write_register(tmp_path, ledger=[trade(booked_at=ts) for ts in timestamps]),
    )
    batches = [
        ledger_updates.filter_by_booking_year(register["ledger"], year)
        for year in (2016, 2017, 9999, None)
    ]
    assert [[row.booked_at for row in batch.collect()] for batch in batches] == [
        [ts] for ts in timestamps
    ]
    pushed_filters = next(
        line
        for line in get_query_plan(batches[1]).splitlines()
        if line.startswith("PushedFilters")
    )
    assert (
        "GreaterThanOrEqual(booked_at,2017" in pushed_filters
        and "LessThan(booked_at,2018" in pushed_filters
    )


def test_rejected_field_corrections_are_quarantined_with_reason(
    spark, tmp_path, output
):
    corrections = [
        (1, "a", 5.0),
        (2, "a", 5.0),
        (3, "a", 0.0, math.inf),
        (4, "b", 5.0),
        (5, "b", 5.0, 0.0),
        (6, "z", 5.0),
        (7, None, 5.0),
    ]
    data_dir = write_register(
        tmp_path / "in",
        ledger=[trade(txn_id=txn_id) for txn_id in "abc"],
        corrections=corrections,
    )
    main(["correct", "--by-field", "--input", data_dir, "--output", output.path])
    ledger, quarantine = (
        spark.read.parquet(f"{output}/field_corrections/{name}")
        for name in ("ledger", "quarantine")
    )
    assert_same_rows(
        ledger.select("settlement_amount", "outcome"),
        [(5.0, "corrected"), (100.0, "conflict"), (100.0, "untouched")],
    )
    assert_same_rows(
        quarantine.select("correction_id", "reason"),
        [
            (3, "no_positive_value"),
            (4, "conflict"),
            (5, "conflict"),
            (6, "unknown_transaction"),
            (7, "unknown_transaction"),
        ],
    )


def test_upsert_ignores_late_arriving_older_versions(spark, output):
    latest = trade("2017-03-01", None, txn_id="a", booked_at=datetime(2017, 3, 2))
    versions = [
        trade(txn_id="a"),
        latest,
        trade(txn_id="a", booked_at=datetime(2017, 1, 10)),
        latest,
    ]
    table = ledger_updates.get_current_trade_table(output)
    for version in versions:
        ledger_updates.upsert_delivery(
            table, create_dataframe(spark, "ledger", [version])
        )
    assert_same_rows(table.read(), create_dataframe(spark, "ledger", [latest]))


def test_returning_holder_starts_new_history_row(spark, tmp_path, output):
    data_dir = write_register(
        tmp_path / "in",
        ledger=[trade("2016-02-01"), trade("2017-05-01")],
        holders=[("H", None)],
    )
    monitor = Monitor.from_folder(spark, data_dir)
    run_dates = history.QUARTER_ENDS[:3]
    with stopped_before_publishing(after=1):
        history.extend_segment_history(monitor, output, run_dates)
    for _ in range(2):
        history_df = history.extend_segment_history(monitor, output, run_dates)
        assert_same_rows(
            history_df.select("valid_from", "valid_to"),
            [(run_dates[0], run_dates[1]), (run_dates[2], None)],
        )


def test_recomputing_threshold_version_is_idempotent(spark, awkward_dir, output):
    monitor = Monitor.from_folder(spark, awkward_dir)
    dates = history.QUARTER_ENDS[1:3]
    rows_before = to_sorted_rows(
        history.write_threshold_versions(monitor, output, dates)
    )
    other_files = StoredTable(output).read([str(dates[1])]).inputFiles()
    assert_same_rows(
        history.write_threshold_versions(monitor, output, dates[:1]), rows_before
    )
    assert (
        other_files
        and StoredTable(output).read([str(dates[1])]).inputFiles() == other_files
    )


def test_validation_quarantines_failing_rows_by_check(spark, tmp_path, output):
    data_dir = write_register(tmp_path / "in", fund_prices=[("F", None, math.nan)] * 3)
    main(["validate", "--input", data_dir, "--output", output.path])
    violations = spark.read.parquet(f"{output}/validation/quarantine").collect()
    failure_counts = {row.check_name: row.failed_rows for row in violations}
    assert failure_counts == {
        "missing_key": 3,
        "repeated_row": 2,
        "bad_quote": 3,
        "unknown_fund": 3,
    }
    assert json.loads(violations[0].record) == {
        "fund_id": "F",
        "effective_date": None,
        "nav": "NaN",
    }


def test_reports_can_be_saved_from_cli(spark, tmp_path, output):
    assert {"daily_nav", "alert_episodes", "review_triage_model"} <= set(REPORTS)
    data_dir = write_register(
        tmp_path / "in", ledger=[trade("2016-05-01"), trade("2017-05-01")]
    )
    main(
        [
            "report",
            "eligible_trades",
            "--input",
            data_dir,
            "--output",
            output.path,
            "--segmentation-end",
            "2016-12-31",
        ]
    )
    assert_same_rows(
        spark.read.parquet(f"{output}/reports/eligible_trades").select("trade_date"),
        [(day("2016-05-01"),)],
    )
