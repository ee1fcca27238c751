"""Parallel reader for CSV files that are too large for a single task.

Spark cannot split multiline CSV files, because a line alone does not show whether it starts a record. That depends on
the number of preceding quotes: an odd count means the line starts inside a quoted field. This module reads the file as
text in multiple splits and uses a prefix sum of their quote counts to find each split's initial quote state. Each task
tracks the state within its splits, so only the lines of multiline records are shuffled.
"""

from __future__ import annotations

import csv
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    bool_and,
    broadcast,
    col,
    collect_list,
    concat,
    get,
    inline,
    lit,
    monotonically_increasing_id,
    octet_length,
    replace,
    shiftright,
    sort_array,
    struct,
    substring_index,
    when,
)

from tidemark.session import get_config_bytes
from tidemark.sources.csv_files import parse_csv_permissive, read_csv_permissive
from tidemark.sources.schemas import Columns, to_ddl
from tidemark.sources.scratch import materialize

# Patterns for a valid RFC 4180 field and record.
_FIELD_PATTERN = r'(?:"(?:[^"]++|"")*+"|[^",]*+)'
_RECORD_PATTERN = rf"\A{_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+\z"

_SPLIT_KEYS = ["path", "split"]


def read_large_csv(spark: SparkSession, path: str, schema: Columns) -> DataFrame:
    """Read CSV like ``read_csv_permissive``, adding the source file name in a ``file`` column.

    Files larger than ``spark.sql.files.maxPartitionBytes`` are read in parallel. A file falls back to a single task if
    its header does not match the schema or if malformed quoting makes quote counting unreliable.
    """
    unsplit_df = read_csv_permissive(spark, path, schema).withColumn(
        "file", col("_metadata.file_name")
    )
    is_large = col("_metadata.file_size") > get_config_bytes(
        spark, "spark.sql.files.maxPartitionBytes"
    )
    text_df = spark.read.text(str(path), lineSep="\n")
    if text_df.filter(is_large).isEmpty():
        return unsplit_df

    splits = materialize(
        _summarise_splits(_add_line_metadata(text_df.filter(is_large))), "splits"
    )
    should_split = is_large & ~col("_metadata.file_path").isin(
        _find_malformed_files(splits, schema)
    )
    records = _assemble_records(
        _add_cumulative_toggles(
            _add_line_metadata(text_df.filter(should_split)), splits
        )
    )
    parsed_df = records.select(
        inline(array(parse_csv_permissive(col("record"), schema))), "file"
    )
    return parsed_df.unionByName(unsplit_df.filter(~should_split))


def _add_line_metadata(text_df: DataFrame) -> DataFrame:
    """Add each line's position and a ``toggles`` flag, set when an odd quote count flips the quote state."""
    quote_count = octet_length("value") - octet_length(replace("value", lit('"')))
    return text_df.select(
        col("_metadata.file_path").alias("path"),
        col("_metadata.file_block_start").alias("split"),
        monotonically_increasing_id().alias("number"),
        col("value").alias("line"),
        (quote_count % 2).alias("toggles"),
    )


def _add_quoting_checks(lines: DataFrame) -> DataFrame:
    """Validate each line's quoting for both initial quote states. Line text is kept only for the first split."""

    def is_well_formed(starts_in_quotes: int) -> Column:
        closing_quote = when(col("toggles") != starts_in_quotes, '"').otherwise("")
        return ~col("line").contains('"') | concat(
            lit('"' * starts_in_quotes), "line", closing_quote
        ).rlike(_RECORD_PATTERN)

    first_split_line = when(col("split") == 0, col("line"))
    return lines.withColumns(
        {
            "fits_closed": is_well_formed(0),
            "fits_open": is_well_formed(1),
            "line": first_split_line,
        }
    )


def _count_toggles_in_split(lines: DataFrame) -> DataFrame:
    """Add ``before``, the number of preceding quote toggles in the split, and ``is_first``, marking its first line.

    The input must come directly from the file scan, so that each task reads whole splits sequentially and in order.
    """

    def add_running_counts(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        current_split, running_total = None, 0
        for batch in filter(len, batches):
            key_columns, toggles = [batch[name] for name in _SPLIT_KEYS], batch[
                "toggles"
            ].to_numpy()
            split_changed = pc.or_(
                *(pc.not_equal(column[1:], column[:-1]) for column in key_columns)
            ).to_numpy(zero_copy_only=False)
            is_first = np.append(
                [column[0].as_py() for column in key_columns] != current_split,
                split_changed,
            )
            prior_toggles = running_total + np.cumsum(toggles, dtype=np.int64) - toggles
            prior_toggles -= np.maximum.accumulate(np.where(is_first, prior_toggles, 0))
            current_split = [column[-1].as_py() for column in key_columns]
            running_total = prior_toggles[-1] + toggles[-1]
            yield batch.append_column("before", pa.array(prior_toggles)).append_column(
                "is_first", pa.array(is_first)
            )

    return lines.mapInArrow(
        add_running_counts,
        to_ddl({**dict(lines.dtypes), "before": "bigint", "is_first": "boolean"}),
    )


def _is_header() -> Column:
    return (col("split") == 0) & col("is_first")


def _is_well_formed_after(prior_toggles: Column) -> Column:
    return when(prior_toggles % 2 == 1, col("fits_open")).otherwise(col("fits_closed"))


def _summarise_splits(lines: DataFrame) -> DataFrame:
    """Aggregate each split's toggle count, validity for both initial quote states and header, if any.

    The ``earlier`` column holds the total toggle count of the preceding splits in the same file.
    """
    splits = (
        _count_toggles_in_split(_add_quoting_checks(lines))
        .groupBy(*_SPLIT_KEYS)
        .agg(
            F.sum("toggles").alias("toggles"),
            bool_and(_is_well_formed_after(col("before"))).alias("fits_closed"),
            bool_and(_is_well_formed_after(col("before") + 1)).alias("fits_open"),
            get(collect_list(when(_is_header(), col("line"))), 0).alias("header"),
        )
    )
    prior_toggles = F.sum("toggles").over(
        Window.partitionBy("path").orderBy("split")
    ) - col("toggles")
    return splits.withColumn("earlier", prior_toggles)


def _add_cumulative_toggles(lines: DataFrame, splits: DataFrame) -> DataFrame:
    joined_df = _count_toggles_in_split(lines).join(
        broadcast(splits.select(*_SPLIT_KEYS, "earlier")), _SPLIT_KEYS
    )
    return joined_df.withColumns(
        {"before": col("earlier") + col("before"), "is_header": _is_header()}
    )


def _find_malformed_files(splits: DataFrame, schema: Columns) -> list[str]:
    has_valid_quoting = bool_and(_is_well_formed_after(col("earlier"))) & (
        F.sum("toggles") % 2 == 0
    )
    files = splits.groupBy("path").agg(has_valid_quoting, F.max("header")).collect()
    return [
        path
        for path, is_valid, header in files
        if not is_valid or next(csv.reader([header])) != list(schema)
    ]


def _assemble_records(lines: DataFrame) -> DataFrame:
    """Reassemble lines into CSV records, grouping only the lines of multiline records.

    A file's n-th multiline record spans quote toggles 2n and 2n + 1, counting from zero.
    """
    lines = lines.filter("NOT is_header")
    is_single_line = (col("before") % 2 == 0) & (col("toggles") == 0)
    single_line_df = lines.filter(is_single_line & (col("line") != "")).select(
        "path", col("line").alias("record")
    )
    record_text = array_join(
        sort_array(collect_list(struct("split", "number", "line")))["line"], "\n"
    )
    multiline_df = (
        lines.filter(~is_single_line)
        .groupBy("path", shiftright("before", 1))
        .agg(record_text.alias("record"))
    )
    return single_line_df.union(multiline_df.select("path", "record")).withColumn(
        "file", substring_index("path", "/", -1)
    )
