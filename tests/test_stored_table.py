"""Test that stored table updates are atomic, idempotent and limited to the affected partitions."""

from pathlib import Path

import pytest
from pyspark.sql.functions import assert_true, col, lit

from tests.builders import create_dataframe
from tests.comparing import assert_same_rows
from tidemark.sources.stored_table import Step, StoredTable

SCHEMA = "id int, month string"
INITIAL_ROWS = [(1, "jan"), (2, "jan"), (3, "feb"), (4, "mar")]


@pytest.fixture
def table(spark, output) -> StoredTable:
    table = StoredTable(output, col("month"))
    table.overwrite(create_dataframe(spark, SCHEMA, INITIAL_ROWS))
    return table


def test_read_fails_before_first_write(output):
    with pytest.raises(FileNotFoundError):
        StoredTable(output).read()


def test_empty_table_preserves_schema(spark, table):
    table.overwrite(create_dataframe(spark, SCHEMA, []))
    assert (
        table.read().dtypes == [("id", "int"), ("month", "string")]
        and table.read().isEmpty()
    )


def test_update_preserves_unaffected_partitions_and_existing_snapshots(spark, table):
    snapshot_df = table.read()
    march_files = table.read(["mar"]).inputFiles()
    table.replace(
        ["jan"],
        table.read_with(
            ["jan"], create_dataframe(spark, SCHEMA, [(1, "jan"), (5, "a/b")])
        ),
    )
    assert_same_rows(table.read(), [(1, "jan"), *INITIAL_ROWS, (5, "a/b")])
    assert_same_rows(table.read(["a/b", "dec"]), [(5, "a/b")])
    assert_same_rows(snapshot_df, INITIAL_ROWS)
    assert table.read(["mar"]).inputFiles() == march_files
    assert [Path(folder).name for folder in table.unused_folders()] == ["part=jan"]


def test_moving_row_rewrites_only_source_partition(spark, table):
    moved_df = create_dataframe(spark, SCHEMA, [(1, "feb")])
    months = table.partitions_holding(moved_df, ["id"])
    table.replace(months, table.read(months).filter("id != 1").union(moved_df))
    assert months == {"jan"}
    assert_same_rows(table.read(), [(1, "feb"), *INITIAL_ROWS[1:]])


def test_append_is_idempotent_across_table_instances(spark, table):
    for batch_id in (0, 0, 1, 0):
        StoredTable(table.folder, col("month")).append(
            create_dataframe(spark, SCHEMA, [(9, "jan")]), Step("batch", batch_id)
        )
    assert_same_rows(table.read(), [*INITIAL_ROWS, (9, "jan"), (9, "jan")])


def test_failed_update_leaves_table_unchanged_and_can_be_retried(spark, table):
    df = spark.range(8).select(col("id").cast("int"), lit("jan").alias("month"))
    with pytest.raises(Exception, match="stopped"):
        table.replace(
            ["jan"],
            df.filter(assert_true(col("id") < 7, "stopped").isNull()),
            Step("update"),
        )
    assert_same_rows(table.read(), INITIAL_ROWS)
    table.replace(["jan"], df, Step("update"))
    assert table.read().count() == 10


def test_append_preserves_existing_files_and_replace_compacts_partition(spark, table):
    initial_files = set(table.read().inputFiles())
    for batch_id in range(3):
        table.append(
            create_dataframe(spark, SCHEMA, [(9, "jan")]), Step("batch", batch_id)
        )
    assert initial_files < set(table.read().inputFiles())
    table.replace(["jan"], table.read(["jan"]))
    assert len(table.read(["jan"]).inputFiles()) == 1
    assert_same_rows(table.read(), INITIAL_ROWS + [(9, "jan")] * 3)
