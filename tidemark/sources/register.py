"""Load the fund register's source tables, validating each against its declared schema."""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tidemark.session import SingleFlightCache, run_concurrently
from tidemark.sources.folders import Folder
from tidemark.sources.schemas import (
    SOURCE_TABLES,
    TABLES,
    Columns,
    to_ddl,
    require_columns,
    resolve_columns,
)

TableReader = Callable[[str, Columns], DataFrame]


def read_parquet_table(
    spark: SparkSession, folder: str, timestamp_dates: bool, name: str, columns: Columns
) -> DataFrame:
    """Read ``<folder>/<name>.parquet`` with the declared columns.

    The stored schema is validated first because Spark would silently fill missing columns with nulls.
    """
    path = f"{folder}/{name}.parquet"
    actual_types = dict(spark.read.parquet(path).dtypes)
    date_columns = [
        column
        for column, data_type in columns.items()
        if data_type == "date" and timestamp_dates
    ]
    timestamp_columns = {
        c: actual_types[c]
        for c in date_columns
        if actual_types.get(c, "").startswith("timestamp")
    }
    resolved_columns = resolve_columns(
        name, columns, actual_types | dict.fromkeys(timestamp_columns, "date")
    )
    df = spark.read.schema(to_ddl(resolved_columns | timestamp_columns)).parquet(path)
    return df.withColumns(
        {column: col(column).cast("date") for column in timestamp_columns}
    )


class Register:
    """Lazily loads source tables by name, e.g. ``register["ledger"]``.

    ``origin`` identifies the data source. It is recorded with saved results so that a result computed from one
    register is never reused for another. ``folder`` is None unless the tables are file-based.
    """

    def __init__(
        self,
        spark: SparkSession,
        reader: TableReader,
        origin: str,
        schemas: Mapping[str, Columns] = TABLES,
        folder: Folder | None = None,
    ) -> None:
        self.spark = spark
        self.origin = origin
        self.folder = folder
        self._read = reader
        self._schemas = schemas
        self._once = SingleFlightCache()

    @classmethod
    def from_folder(
        cls,
        spark: SparkSession,
        folder: str,
        schemas: Mapping[str, Columns] = TABLES,
        timestamp_dates: bool = False,
    ) -> Register:
        """Create a Parquet-backed register. ``timestamp_dates`` casts date columns stored as timestamps to dates."""
        root = Folder(spark, folder)
        return cls(
            spark,
            partial(read_parquet_table, spark, root.path, timestamp_dates),
            root.path,
            schemas,
            root,
        )

    def __getitem__(self, name: str) -> DataFrame:
        return self._once(name, lambda: self._read(name, self._schemas[name]))

    def having(self, name: str, *columns: str) -> DataFrame:
        """Return a table after validating that it has the given optional columns."""
        schema = self._schemas[name]
        require_columns(
            name,
            {column: schema[column] for column in columns},
            dict(self[name].dtypes),
        )
        return self[name]

    def size(self, table_names: Sequence[str]) -> float:
        """Return the total stored size of the given tables in bytes, or infinity if unknown."""
        return (
            sum(self.folder.size(f"{name}.parquet") for name in table_names)
            if self.folder
            else math.inf
        )

    def check(self, table_names: Sequence[str] = SOURCE_TABLES) -> Register:
        """Validate the tables eagerly so that a missing table or column fails a job before it writes anything."""
        load_tasks = [partial(self.__getitem__, name) for name in table_names]
        self._once(
            tuple(table_names), lambda: run_concurrently(self.spark, *load_tasks)
        )
        return self


def schemas_with_rating(*rating_columns: str) -> dict[str, Columns]:
    """Return the declared schemas with ``rating_columns`` added to holder_info as string columns."""
    return {
        **TABLES,
        "holder_info": {
            **TABLES["holder_info"],
            **dict.fromkeys(rating_columns, "string"),
        },
    }
