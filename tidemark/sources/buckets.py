"""Bucketed Parquet tables that can be joined on their bucket key without being shuffled."""

from __future__ import annotations

import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    when,
)
from pyspark.sql.types import StructType

SALT_COLUMN = "lane"


class BucketSpec(NamedTuple):
    """A layout of ``size`` buckets, hashed on ``key`` and a salt. One task reads a whole bucket, so each ``hot``
    key is spread over up to ``size`` salt values to reduce skew. All other keys use salt 0.
    """

    key: str
    size: int
    hot: Sequence[str] = ()

    def with_lanes(self, df: DataFrame) -> DataFrame:
        """Add the salt column, which downstream transformations must preserve."""
        return df.withColumn(
            SALT_COLUMN,
            when(self._is_hot(), spark_partition_id() % self.size).otherwise(0),
        )

    def number(self) -> Column:
        """Return the bucket ID that Spark assigns to each row."""
        return pmod(F.hash(self.key, SALT_COLUMN), lit(self.size))

    def write(self, df: DataFrame, path: str, partition_by: str) -> None:
        with _temporary_table_name(df.sparkSession) as table_name:
            writer = df.write.partitionBy(partition_by).bucketBy(
                self.size, self.key, SALT_COLUMN
            )
            writer.saveAsTable(table_name, format="parquet", path=path)

    def read(
        self, spark: SparkSession, schema: StructType, root: str, folders: Sequence[str]
    ) -> DataFrame:
        """Read the given folders under ``root`` as a single bucketed table, with one task per bucket."""
        path = f"{root}/{{{','.join(folders)}}}"
        bucket_clause = (
            f"CLUSTERED BY (`{self.key}`, {SALT_COLUMN}) INTO {self.size} BUCKETS"
        )
        with _temporary_table_name(spark) as table_name:
            spark.sql(
                f"CREATE TABLE {table_name} ({schema.toDDL()}) USING parquet {bucket_clause} LOCATION :path",
                {"path": path},
            )
            return spark.table(table_name)

    def join(self, bucketed_df: DataFrame, other_df: DataFrame, how: str) -> DataFrame:
        """Perform a salted join on the bucket key. Only ``other_df`` is shuffled or broadcast."""
        salts = explode(
            sequence(lit(0), when(self._is_hot(), self.size - 1).otherwise(0))
        )
        return bucketed_df.join(
            other_df.withColumn(SALT_COLUMN, salts), [self.key, SALT_COLUMN], how
        )

    def _is_hot(self) -> Column:
        return col(self.key).isin(list(self.hot))


@contextmanager
def _temporary_table_name(spark: SparkSession) -> Iterator[str]:
    """Yield a unique table name and drop the table on exit.

    Spark requires a catalog entry for bucketing. The table is external, so dropping it keeps the data files.
    """
    table_name = f"tidemark_{uuid.uuid4().hex}"
    try:
        yield table_name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")
