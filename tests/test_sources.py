"""Test I/O for Parquet with declared schemas, CSV, a database and the scratch directory."""

import math
from collections import Counter
from datetime import datetime, timedelta
from pathlib import Path
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.errors import AnalysisException

from tests.builders import arrow_table, day, create_dataframe, trade, write_register
from tidemark import Register
from tidemark.jobs.results_sql import VALUED_TRADES_SQL
from tidemark.sources.csv_files import read_csv, write_csv
from tidemark.sources.schemas import SchemaError
from tidemark.sources.scratch import CHECKPOINT_DIR_KEY, materialize, scratch_folder

EDGE_CASE_STRINGS = [
    None,
    "",
    "NULL",
    "\\N",
    " a ",
    "02",
    "a\r\nb",
    "\r",
    '"',
    'a"b\\',
    ",",
    "#x",
    "\x00",
    "Ωμέγα😀",
    "x" * 70_000,
]


@pytest.mark.parametrize(
    ("columns", "complaint"),
    [
        ({"holder_id": "string"}, "holder_type is missing"),
        ({"holder_id": "int", "holder_type": "string"}, "holder_id is int"),
    ],
)
def test_missing_or_mistyped_column_fails_schema_validation(
    spark, tmp_path, columns, complaint
):
    data_dir = write_register(tmp_path)
    pq.write_table(arrow_table(columns, []), tmp_path / "holders.parquet")
    with pytest.raises(SchemaError, match=complaint):
        Register.from_folder(spark, data_dir).check()


def test_missing_table_fails_schema_validation(spark, tmp_path):
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        Register.from_folder(spark, tmp_path).check()


@given(
    st.lists(
        st.tuples(
            st.text(),
            st.floats(allow_nan=False),
            st.datetimes(datetime(1900, 1, 1)),
            st.none() | st.text(',"\r\n\\ '),
        ),
        min_size=20,
    )
)
def test_csv_round_trip_is_lossless(spark, tmp_path_factory, generated_rows):
    rows = [
        *generated_rows,
        *[(text, math.pi, None, text) for text in EDGE_CASE_STRINGS],
    ]
    source_df = create_dataframe(
        spark, "first string, number double, moment timestamp_ntz, last string", rows
    )
    path = tmp_path_factory.mktemp("csv")
    write_csv(source_df, path)
    assert Counter(
        map(tuple, read_csv(spark, path, dict(source_df.dtypes)).collect())
    ) == Counter(rows)


def test_empty_csv_includes_header(spark, tmp_path):
    write_csv(create_dataframe(spark, "holders", []), tmp_path / "empty")
    assert [file.read_text() for file in tmp_path.glob("empty/*.csv")] == [
        "holder_id,holder_type\n"
    ]


@pytest.mark.parametrize("content", ["size,name\n1,2\n", "name,size\na,many\n"])
def test_read_csv_fails_on_schema_mismatch(spark, tmp_path, content):
    (tmp_path / "file.csv").write_text(content)
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        read_csv(spark, tmp_path, {"name": "string", "size": "double"}).collect()


@pytest.fixture(scope="module")
def ledger(spark):
    dates = [
        None,
        *[day("2016-01-25") + timedelta(days=offset) for offset in range(380)],
    ]
    edge_cases = [
        {"txn_type": "02 "},
        {"allotted_flag": "Y "},
        {"ref_type": "RE "},
        {"txn_subtype": "1 "},
        {"holder_id": None},
    ]
    defaults = {"txn_subtype": "", "ref_type": ""}
    rows = [
        *[trade(trade_date, **defaults) for trade_date in dates],
        *[trade(**defaults | overrides) for overrides in edge_cases],
    ]
    return create_dataframe(
        spark, "ledger", [*rows, trade(**defaults, remarks="x" * 40_000 + "dividend")]
    )


def test_materialize_writes_to_session_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None) or ""
    files = materialize(spark.range(3), "test").inputFiles()
    assert files and all(
        checkpoint_dir in file and Path(file).parent.name.startswith("tidemark-test-")
        for file in files
    )


def test_scratch_folder_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=CHECKPOINT_DIR_KEY):
        scratch_folder(SimpleNamespace(conf={}, sparkContext=spark_context), "test")


@pytest.mark.parametrize(
    "own_file", ["notes.txt", "part-time.csv", "a=b", "year=2017/notes.txt"]
)
def test_overwrites_previous_output_but_not_user_files(spark, output, own_file):
    write_csv(spark.range(3), output.path)
    assert output.overwrite_parquet(spark.range(2)).count() == 2

    user_file = Path(output.path, own_file)
    user_file.parent.mkdir(exist_ok=True)
    user_file.write_text("kept")
    for write in (output.overwrite_parquet, lambda df: write_csv(df, output.path)):
        with pytest.raises(FileExistsError, match=user_file.name):
            write(spark.range(1))
    assert user_file.read_text() == "kept"
