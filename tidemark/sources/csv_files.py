"""CSV readers and writers with lossless round-tripping.

The format is RFC 4180 in UTF-8 with a header. An unquoted empty field is null and a quoted one is an empty
string. Whitespace, line breaks and full numeric and timestamp precision are preserved.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql.functions import from_csv

from tidemark.sources.folders import Folder
from tidemark.sources.schemas import Columns, to_ddl

# Holds the raw text of a record that does not match the schema; null for valid records.
REJECTED_RECORD_COLUMN = "rejected_record"

_FIELD_OPTIONS = {
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "dateFormat": "yyyy-MM-dd",
}
_FORMAT_OPTIONS = {
    **_FIELD_OPTIONS,
    "header": True,
    "encoding": "UTF-8",
    "lineSep": "\n",
}
_PERMISSIVE_OPTIONS = {
    "mode": "PERMISSIVE",
    "columnNameOfCorruptRecord": REJECTED_RECORD_COLUMN,
}

# Spark reads every field that equals nullValue as null, even if quoted. A random sentinel that never
# occurs in the data ensures that only unquoted empty fields become null.
_NULL_OPTIONS = {"nullValue": uuid.uuid4().hex}


def write_csv(df: DataFrame, path: str) -> None:
    """Write one CSV file per task, overwriting previous output. An empty DataFrame still produces a header."""
    writer = df.write.mode("overwrite").options(
        **_FORMAT_OPTIONS, timestampNTZFormat="yyyy-MM-dd'T'HH:mm:ss.SSSSSS"
    )
    writer.csv(Folder(df.sparkSession, path).replaceable_path())


def read_csv(spark: SparkSession, path: str, schema: Columns) -> DataFrame:
    """Read CSV with an explicit schema. A mismatched header or malformed record fails the job."""
    return _build_reader(spark, schema).csv(str(path), mode="FAILFAST")


def read_csv_permissive(spark: SparkSession, path: str, schema: Columns) -> DataFrame:
    """Read CSV like ``read_csv``, but capture malformed records in ``REJECTED_RECORD_COLUMN``."""
    reader = _build_reader(spark, {**schema, REJECTED_RECORD_COLUMN: "string"})
    return reader.csv(str(path), **_PERMISSIVE_OPTIONS)


def parse_csv_permissive(record: Column, schema: Columns) -> Column:
    """Parse a raw CSV record into a struct matching the output of ``read_csv_permissive``."""
    return from_csv(
        record,
        to_ddl({**schema, REJECTED_RECORD_COLUMN: "string"}),
        _FIELD_OPTIONS | _NULL_OPTIONS | _PERMISSIVE_OPTIONS,
    )


def _build_reader(spark: SparkSession, schema: Columns) -> DataFrameReader:
    return spark.read.schema(to_ddl(schema)).options(
        **_FORMAT_OPTIONS, **_NULL_OPTIONS, multiLine=True, enforceSchema=False
    )
