"""Test that large CSV files are read in parallel with the same result as a single-task read."""

import random

import pytest
from pyspark.sql.functions import spark_partition_id

from tests.builders import create_dataframe
from tests.comparing import assert_same_rows, to_sorted_rows, count_shuffled_rows
from tidemark.sources.csv_files import read_csv_permissive, write_csv
from tidemark.sources.large_csv import read_large_csv

COLUMNS = {"first": "string", "number": "double", "last": "string"}
HEADER = "first,number,last\n"


@pytest.fixture(autouse=True)
def small_splits(set_conf):
    set_conf(
        {
            "spark.sql.files.maxPartitionBytes": "2k",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )


def test_single_multiline_csv_is_parsed_in_parallel(spark, tmp_path):
    rng = random.Random(0)

    def generate_text() -> str | None:
        return rng.choice(
            [None, "NULL", "".join(rng.choices('"\n\r, a\\😀', k=rng.randrange(9)))]
        )

    # The long fields span entire input splits, and the second contains text that looks like CSV records.
    rows = [(generate_text(), float(i), generate_text()) for i in range(900)]
    rows[300:300] = [("line\n" * 2000, None, ""), ('a,1.0,"b"\n\n' * 500, -1.0, None)]
    write_csv(
        create_dataframe(
            spark, "first string, number double, last string", rows
        ).coalesce(1),
        tmp_path,
    )

    actual = to_sorted_rows(
        read_large_csv(spark, tmp_path, COLUMNS).select(
            *COLUMNS, "rejected_record", spark_partition_id()
        )
    )
    assert_same_rows([row[:4] for row in actual], [(*row, None) for row in rows])
    assert len({row[4] for row in actual}) >= 8


def test_malformed_records_stray_quotes_and_small_files_match_single_task_read(
    spark, tmp_path
):
    valid_records = "".join(f'a,{i},"b\nc"\n' for i in range(300))

    # Synthetic CSV files, deliberately malformed.
    files = {
        "mistyped": f'{valid_records}x,many,"y\nz"\n\ncut\n   \n{valid_records}last,1,line',
        "stray": f'{valid_records}size 5",1,x\n{valid_records}size 7",2,x\n{valid_records}',
        "unclosed": f'{valid_records}a,1,"never closed\n',
        "small": "a,1,b\n",
    }
    for name, records in files.items():
        (tmp_path / f"{name}.csv").write_text(HEADER + records)
    expected = read_csv_permissive(spark, tmp_path, COLUMNS).select(
        "*", "_metadata.file_name"
    )
    assert_same_rows(read_large_csv(spark, tmp_path, COLUMNS), expected)


def test_only_multiline_records_are_shuffled(spark, tmp_path, set_conf):
    # Give each task several splits and force Arrow batch boundaries to fall inside records.
    set_conf(
        {
            "spark.sql.execution.arrow.maxRecordsPerBatch": "7",
            "spark.sql.files.openCostInBytes": "1",
        }
    )
    rows = [("a", float(i), "b" if i % 50 else "b\nc\nd") for i in range(1000)]
    for name in "xyz":
        (tmp_path / f"{name}.csv").write_text(
            HEADER + "".join('{},{},"{}"\n'.format(*row) for row in rows)
        )
    actual = read_large_csv(spark, tmp_path, COLUMNS)
    assert 0 < count_shuffled_rows("path", actual) <= 3 * 20 * 3
    assert_same_rows(actual.select(*COLUMNS), rows * 3)


def test_large_file_with_mismatched_header_fails(spark, tmp_path):
    (tmp_path / "dump.csv").write_text("last,number,first\n" + "a,1,b\n" * 1000)
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        read_large_csv(spark, tmp_path, COLUMNS).collect()
