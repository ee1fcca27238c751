"""General-purpose DataFrame helpers."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, date_add, explode, lit, xxhash64

from tidemark.functions.money import finite_or_null
from tidemark.settings import Period


def union_all(frames: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), frames
    )


def nullify_non_finite(rows: DataFrame) -> DataFrame:
    """Replace NaN and infinite values with null in every double column. Spark sorts NaN above all numbers."""
    return rows.withColumns(
        {
            name: finite_or_null(name)
            for name, data_type in rows.dtypes
            if data_type == "double"
        }
    )


def content_hash(rows: DataFrame) -> int:
    """Return a checksum of the DataFrame's contents that is independent of row order."""
    return int(
        rows.agg(F.sum(xxhash64(*rows.columns).cast("decimal(20,0)"))).first()[0] or 0
    )


def build_date_spine(
    spark: SparkSession, period: Period, date_column: str
) -> DataFrame:
    """Return one row for each day of the period."""
    day_offsets = spark.range(0, period.day_count, numPartitions=1)
    return day_offsets.select(
        date_add(lit(period.first), col("id").cast("int")).alias(date_column)
    )


def cross_join_values(rows: DataFrame, **choices: Sequence[Any]) -> DataFrame:
    """Cross join the rows with each list of values, adding one column per keyword argument."""
    for name, values in choices.items():
        rows = rows.withColumn(name, explode(array(*map(lit, values))))
    return rows


def build_report_keys(spark: SparkSession, **choices: Sequence[Any]) -> DataFrame:
    """Return every combination of the given key values, so a report can include groups with no data."""
    return cross_join_values(spark.range(0, 1, numPartitions=1), **choices).drop("id")
