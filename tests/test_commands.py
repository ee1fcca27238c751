"""End-to-end CLI tests on small registers of synthetic trades."""

import json
from datetime import datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.builders import arrow_table, day, create_dataframe, trade, write_register
from tests.comparing import assert_same_rows
from tests.stopping import stopped_before_publishing
from tidemark import Register, StoredTable
from tidemark.cli import main
from tidemark.jobs.alert_tables import StaleTableError
from tidemark.plans import controls
from tidemark.sources.csv_files import read_csv, write_csv
from tidemark.sources.outputs import OutputStore
from tidemark.sources.schemas import (
    FREQUENCY_ALERTS_SCHEMA,
    TABLES,
    THRESHOLDS_SCHEMA,
    SchemaError,
)
from tidemark.streaming.prices import DailyNavStream

YEAR = ["--scenario", "ALL", "--first", "2017-01-01", "--last", "2017-12-31"]
SNAPSHOT = "snapshots/ALL_2017-01-01_2017-12-31"

# The amount doubles in the calibration period and triples in the detection period, exceeding the threshold.
RISING_TRADES = [
    trade("2016-01-10", 50.0),
    trade("2016-06-01", 100.0),
    trade("2017-01-10", 300.0),
]


@pytest.fixture
def tidemark(spark, tmp_path, output):
    """Return a function that runs a CLI command on the register in the ``in`` folder."""
    return lambda *args: main(
        [*map(str, args), "--input", str(tmp_path / "in"), "--output", output.path]
    )


def save_model(output, peak_threshold: float) -> None:
    header = ",".join(THRESHOLDS_SCHEMA)
    files = {
        "segments": "holder_id,quant_segment\nH,S\n",
        "thresholds_avg": f"{header}\n",
        "thresholds_peak": f"{header}\nIndividual,S,0.75,{peak_threshold}\n",
    }
    for name, content in files.items():
        Path(output.path, name).mkdir(parents=True, exist_ok=True)
        Path(output.path, name, "edited.csv").write_text(content)
        Path(output.path, name, "_SUCCESS").touch()


def test_stages_run_individually(tidemark, tmp_path, output):
    write_register(tmp_path / "in", ledger=RISING_TRADES, holders=[("H", None)])
    for stage in ("segment", "calibrate", "detect"):
        tidemark(stage)
    alerts_df = OutputStore(output).read_by_metric("alerts")
    assert_same_rows(
        alerts_df.select("metric", "increase", "avg_p75"),
        [("avg", 3.0, 2.0), ("peak", 3.0, 2.0)],
    )


def test_schema_validation_requires_only_columns_used_by_job(
    spark, tidemark, tmp_path, output
):
    data_dir = write_register(
        tmp_path / "in", ledger=RISING_TRADES, holders=[("H", None)]
    )
    pq.write_table(
        arrow_table(TABLES["ledger"], RISING_TRADES).drop_columns("booked_at"),
        f"{data_dir}/ledger.parquet",
    )
    pq.write_table(
        pa.table({"holder_id": ["H"], "other": ["Watch List"]}),
        f"{data_dir}/holder_info.parquet",
    )

    with pytest.raises(SchemaError, match="risk_rating is missing"):
        tidemark("run")
    with pytest.raises(SchemaError, match="booked_at is missing"):
        controls.booking_delays(spark, data_dir)
    assert output.names() == []
    tidemark("run", "--rating-column", "other")
    assert_same_rows(
        OutputStore(output).read("alerts_peak").select("risk_rating", "increase"),
        [("Watch List", 3.0)],
    )


def test_timestamp_date_columns_require_opt_in(
    spark, tidemark, tmp_path, output, set_conf
):
    set_conf({"spark.sql.session.timeZone": "Pacific/Kiritimati"})
    data_dir = write_register(tmp_path / "in")
    year_end_ts = datetime(2017, 12, 31, 23, 59, 59)
    rows_by_table = {
        "ledger": [trade(year_end_ts, txn_currency="EUR"), trade(datetime(2018, 1, 1))],
        "fx_rates": [
            ("EUR", "USD", datetime(2017, 12, 31), 1.0),
            ("EUR", "USD", year_end_ts, 3.0),
        ],
    }
    for name, rows in rows_by_table.items():
        schema = {
            column: dtype.replace("date", "timestamp_ntz")
            for column, dtype in TABLES[name].items()
        }
        pq.write_table(arrow_table(schema, rows), f"{data_dir}/{name}.parquet")

    with pytest.raises(SchemaError, match="is timestamp_ntz, not date"):
        Register.from_folder(spark, data_dir).check()
    tidemark("value", *YEAR, "--timestamp-dates")
    snapshot_df = (
        StoredTable(output / SNAPSHOT).read().select("trade_date", "amount_usd")
    )
    assert_same_rows(snapshot_df, [(day("2017-12-31"), 200.0)])


def test_refresh_corrects_delivered_trades_missing_from_input(
    tidemark, tmp_path, output
):
    write_register(
        tmp_path / "in",
        ledger=[trade(txn_id="A")],
        corrections=[(1, "A", 7.0), (2, "B", 9.0)],
    )
    delivery_dir = write_register(
        tmp_path / "delivery", ledger=[trade(txn_id="A"), trade(txn_id="B")]
    )
    with pytest.raises(SystemExit, match="no snapshot"):
        tidemark("refresh", *YEAR)
    tidemark("value", *YEAR)
    tidemark("refresh", *YEAR, "--delivery", delivery_dir)
    tidemark("refresh", *YEAR)
    amounts_df = StoredTable(output / SNAPSHOT).read().select("txn_id", "amount_usd")
    assert_same_rows(amounts_df, [("A", 7.0), ("A", 7.0), ("B", 9.0)])


def test_backfill_requires_restart_after_thresholds_change(tidemark, tmp_path, output):
    write_register(tmp_path / "in", ledger=RISING_TRADES, holders=[("H", None)])
    backfill_args = ["backfill", "--first", "2017-01-01", "--last", "2017-01-31"]
    save_model(output, peak_threshold=5)
    tidemark(*backfill_args)
    tidemark(*backfill_args)
    assert StoredTable(output / "backfill").read().isEmpty()

    save_model(output, peak_threshold=2)
    with pytest.raises(StaleTableError):
        tidemark(*backfill_args)
    tidemark(*backfill_args, "--restart")
    assert_same_rows(
        StoredTable(output / "backfill").read().select("metric", "increase"),
        [("peak", 3.0)],
    )


def test_daily_run_backfills_previously_failed_day(tidemark, tmp_path, output):
    days = ["2017-02-07", "2017-02-08"]
    write_register(
        tmp_path / "in", ledger=map(trade, days, [1.0, 2.0]), holders=[("H", None)]
    )
    save_model(output, peak_threshold=2)
    with stopped_before_publishing("alert_table/versions"):
        tidemark("daily", "--day", days[0])
    tidemark("daily", "--day", days[1])
    assert_same_rows(
        StoredTable(output / "alert_table").read().select("first_as_of"),
        [(day(as_of),) for as_of in days],
    )


def test_history_and_frequency(spark, tidemark, tmp_path, output):
    write_register(
        tmp_path / "in",
        ledger=RISING_TRADES + RISING_TRADES[1:2] + RISING_TRADES[2:] * 4,
        holders=[("H", None)],
    )
    tidemark("history", "--dates", "2016-12-31")
    tidemark("frequency")
    assert_same_rows(
        StoredTable(output / "segment_history").read().select("valid_from"),
        [(day("2016-12-31"),)],
    )
    assert_same_rows(
        StoredTable(output / "threshold_history").read().select("threshold").distinct(),
        [(2.0,)],
    )
    alerts_df = read_csv(spark, f"{output}/frequency/alerts", FREQUENCY_ALERTS_SCHEMA)
    assert_same_rows(
        alerts_df.select("trigger_count", "usual_count", "threshold"), [(5, 2.0, 2.0)]
    )


def test_correct_and_upsert(tidemark, tmp_path, output):
    versions = [
        trade(amount=float(hour), txn_id="A", booked_at=datetime(2017, 1, 10, hour))
        for hour in (2, 1)
    ]
    for corrections in ([(1, "A", 7.0)], [(2, "A", 8.0)]):
        write_register(tmp_path / "in", ledger=versions, corrections=corrections)
        tidemark("correct")
    tidemark("upsert")
    assert_same_rows(
        StoredTable(output / "corrected_ledger").read().select("settlement_amount"),
        [(8.0,)] * 2,
    )
    assert_same_rows(
        StoredTable(output / "current_trades").read().select("settlement_amount"),
        [(2.0,)],
    )


def test_load_csv(spark, tidemark, tmp_path, output):
    write_csv(create_dataframe(spark, "ledger", RISING_TRADES), tmp_path / "in")
    tidemark("load-csv")
    accepted_df = spark.read.parquet(f"{output}/csv_load/records/outcome=accepted")
    assert_same_rows(
        accepted_df.select(*TABLES["ledger"]),
        create_dataframe(spark, "ledger", RISING_TRADES),
    )


def test_extract(spark, tmp_path, output):
    spark._jvm.java.lang.System.setProperty(
        "derby.stream.error.file", str(tmp_path / "derby.log")
    )
    url = "jdbc:derby:memory:commands;create=true"
    create_dataframe(spark, "ledger", RISING_TRADES).drop("booked_at").write.jdbc(
        url, "ledger"
    )
    (tmp_path / "connection.json").write_text(json.dumps({"url": url}))
    main(
        [
            "extract",
            *YEAR,
            "--database",
            str(tmp_path / "connection.json"),
            "--output",
            output.path,
        ]
    )
    assert_same_rows(
        spark.read.parquet(f"{output}/extract").select("settlement_amount"), [(300.0,)]
    )


def test_stream(tidemark, tmp_path, output):
    (tmp_path / "feed").mkdir()
    quotes = [("F", day("2017-01-01"), 1.0), ("F", day("2017-01-03"), 2.0)]
    pq.write_table(
        arrow_table(TABLES["fund_prices"], quotes), tmp_path / "feed" / "quotes.parquet"
    )
    tidemark("stream", "daily-nav", "--feed", tmp_path / "feed")
    assert_same_rows(
        DailyNavStream(output / "streams/daily-nav").read().select("nav"),
        [(1.0,), (1.0,), (2.0,)],
    )
