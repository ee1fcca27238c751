"""Test that corrections are merged into a bucketed ledger or snapshot without shuffling the stored rows."""

import re
from collections import Counter
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import input_file_name

from tests.builders import arrow_table, create_dataframe, trade, write_register
from tests.comparing import assert_same_rows, get_query_plan
from tidemark import ALL, Monitor, Register
from tidemark.jobs import ledger_updates
from tidemark.jobs.snapshots import Snapshot
from tidemark.operators.corrections import correct_ledger
from tidemark.settings import DEFAULTS
from tidemark.sources.buckets import BucketSpec
from tidemark.sources.schemas import TABLES
from tidemark.sources.stored_table import Step

LEDGER = [
    trade(f"2017-0{1 + n % 4}-05", txn_id="flood" if n % 3 == 0 else f"{n:08x}")
    for n in range(6000)
]


@pytest.fixture
def register(spark, tmp_path, set_conf, monkeypatch) -> Register:
    set_conf(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.files.maxPartitionBytes": "6k",
        }
    )
    monkeypatch.setattr(ledger_updates, "_PARTITIONS_PER_BUCKET", 1)
    data_dir = write_register(tmp_path / "in", corrections=[(1, "00000001", 5.0)])
    pq.write_table(
        arrow_table(TABLES["ledger"], LEDGER),
        Path(data_dir, "ledger.parquet"),
        row_group_size=300,
    )
    return Register.from_folder(spark, data_dir)


@pytest.fixture
def plans(monkeypatch) -> list[str]:
    """Return a list that captures the query plan of each bucketed write."""
    captured_plans = []
    original_write = BucketSpec.write

    def capture_plan_and_write(bucket_spec, df, *args):
        captured_plans.append(get_query_plan(df))
        original_write(bucket_spec, df, *args)

    monkeypatch.setattr(BucketSpec, "write", capture_plan_and_write)
    return captured_plans


def assert_shuffles_only_winners(plan: str) -> None:
    (shuffled_columns,) = re.findall(
        r"^\(\d+\) Exchange\nInput \[\d+\]: (.*)", plan, re.MULTILINE
    )
    assert (
        "winner" in shuffled_columns
        and "holder_id" not in shuffled_columns
        and "Bucketed: true" in plan
    )


def test_merge_shuffles_only_corrections_and_spreads_hot_key_across_buckets(
    spark, register, output, plans
):
    folder = output / "it's here"
    ledger_updates.correct_stored_ledger(register, folder)
    table = ledger_updates.get_corrected_table(folder)
    batches = [
        [(2, "flood", 7.0)],
        [(10 + n, row["txn_id"], 9.0) for n, row in enumerate(LEDGER[1::30])],
    ]
    for batch in batches:
        ledger_updates.merge_corrections(
            table, create_dataframe(spark, "corrections", batch)
        )

    all_corrections_df = register["corrections"].union(
        create_dataframe(spark, "corrections", sum(batches, []))
    )
    expected_df = correct_ledger(register["ledger"], all_corrections_df)
    assert_same_rows(table.read().select(*expected_df.columns), expected_df)

    for plan in plans[1:]:
        assert_shuffles_only_winners(plan)
    files = table.read().filter("txn_id = 'flood'").select(input_file_name()).collect()
    rows_per_bucket = Counter(re.search(r"_(\d+)\.c\d+", file)[1] for (file,) in files)
    assert len(plans) == 3 and max(rows_per_bucket.values()) < len(files) / 2
    assert not spark.catalog.listTables()


def test_snapshot_corrections_use_bucketed_join_after_append(
    spark, register, output, plans
):
    snapshot = Snapshot(Monitor(register), output, ALL, DEFAULTS.segmentation_period)
    snapshot.write(in_buckets=True)
    snapshot.add_trades(
        create_dataframe(spark, "ledger", [trade(txn_id="flood"), trade(txn_id="new")]),
        Step("delivery"),
    )
    snapshot.apply_corrections(
        create_dataframe(spark, "corrections", [(1, "flood", 7.0), (2, "new", 9.0)])
    )
    assert_same_rows(
        snapshot.read().groupBy("amount_usd").count(),
        [(7.0, 2001), (9.0, 1), (100.0, 4000)],
    )
    assert_shuffles_only_winners(plans[-1])
