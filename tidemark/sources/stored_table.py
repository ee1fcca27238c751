"""A versioned Parquet table with atomic commits.

Parquet has no transactions, so each update writes new folders and then commits a small JSON manifest listing
the folders that make up the table. Readers see either the old snapshot or the new one. An interrupted update
leaves only unreferenced folders. Updates rewrite only the affected partitions.

Concurrent writers are not supported. This module never deletes data; see ``unused_folders``.
"""

from __future__ import annotations

import uuid
from collections.abc import Collection, Sequence
from dataclasses import asdict, dataclass, field
from typing import Any, NamedTuple
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from tidemark.operators.joins import lookup
from tidemark.sources.buckets import BucketSpec
from tidemark.sources.folders import Folder

_PARTITION_COLUMN = "part"


class Step(NamedTuple):
    """Identifies an update so it is applied only once. Keys sharing a name must be committed in ``number`` order."""

    name: str
    number: int = 0


@dataclass(frozen=True)
class _Version:
    number: int = 0
    schema: dict[str, Any] | None = None
    folders: dict[str, list[str]] = field(default_factory=dict)
    steps: dict[str, int] = field(default_factory=dict)
    buckets: Sequence | None = None


class StoredTable:
    """A table in ``folder``, partitioned by ``partition_expr``, which must yield a short, non-null string.

    Rows are rebalanced before writing so that small partitions produce one file and large ones are split.
    Unbucketed tables can override the session's codec with ``compression``.
    """

    def __init__(
        self,
        folder: Folder,
        partition_expr: Column | None = None,
        compression: str | None = None,
    ) -> None:
        self.folder = folder
        self._compression = compression
        self._divided = partition_expr is not None
        self._partition = lit("all") if partition_expr is None else partition_expr
        self._known = _Version()

    def exists(self) -> bool:
        return self.version_number() > 0

    def version_number(self) -> int:
        return self._version().number

    def buckets(self) -> BucketSpec | None:
        stored_spec = self._version().buckets
        return stored_spec and BucketSpec(*stored_spec)

    def last_taken(self, name: str) -> int:
        """Return the last committed sequence number for an idempotency key name, or -1 if there is none."""
        return self._version().steps.get(name, -1)

    def has_taken(self, idempotency_key: Step | None) -> bool:
        return (
            idempotency_key is not None
            and self.last_taken(idempotency_key.name) >= idempotency_key.number
        )

    def read(self, partitions: Collection[str] | None = None) -> DataFrame:
        """Read the current snapshot, optionally limited to ``partitions``. Later commits do not affect the result."""
        version = self._version()
        if version.schema is None:
            raise FileNotFoundError(f"no complete table in {self.folder}")
        paths = [f"{self.folder}/{folder}" for folder in self._folders(partitions)]
        return self.folder.spark.read.schema(
            StructType.fromJson(version.schema)
        ).parquet(*paths)

    def joined(
        self,
        other_df: DataFrame,
        join_key: str,
        how: str,
        partitions: Collection[str] | None = None,
    ) -> DataFrame:
        """Read this table and join it to ``other_df``. This side is not shuffled if bucketed by ``join_key``."""
        df = self.read(partitions)
        folders = self._folders(partitions)
        buckets = self.buckets()
        if not (folders and buckets and buckets.key == join_key):
            return lookup(df, other_df, [join_key], how)
        return buckets.join(
            buckets.read(df.sparkSession, df.schema, self._address(), folders),
            other_df,
            how,
        )

    def read_with(self, partitions: Collection[str], df: DataFrame) -> DataFrame:
        """Union ``df`` with the given partitions. If ``partitions`` is empty, the table need not exist yet."""
        return df.unionByName(self.read(partitions)) if partitions else df

    def partitions_of(self, df: DataFrame) -> set[str]:
        return {row[0] for row in df.select(self._partition).distinct().collect()}

    def partitions_holding(
        self, keys_df: DataFrame, join_keys: Sequence[str]
    ) -> set[str]:
        """Return the partitions with rows matching ``keys_df`` on ``join_keys``. Only the key columns are scanned."""
        if not self.exists():
            return set()
        return self.partitions_of(
            lookup(
                self.read(), keys_df.select(*join_keys).distinct(), join_keys, "semi"
            )
        )

    def overwrite(
        self,
        df: DataFrame,
        idempotency_key: Step | None = None,
        buckets: BucketSpec | None = None,
    ) -> None:
        """Overwrite the table with ``df`` and clear earlier idempotency keys. Later updates reuse ``buckets``."""
        self._publish(
            _Version(self._version().number, buckets=buckets), df, (), idempotency_key
        )

    def append(self, df: DataFrame, idempotency_key: Step) -> None:
        self.replace((), df, idempotency_key)

    def replace(
        self,
        partitions: Collection[str],
        df: DataFrame,
        idempotency_key: Step | None = None,
        in_place: bool = False,
    ) -> None:
        """Atomically drop ``partitions`` and append ``df``, unless ``idempotency_key`` is already committed.

        Set ``in_place`` to skip the shuffle when ``df`` is still distributed by the table's buckets. Each append
        adds a folder to a partition; replacing the partition with its own rows compacts it into one folder.
        """
        if not self.has_taken(idempotency_key):
            self._publish(self._version(), df, partitions, idempotency_key, in_place)

    def unused_folders(self) -> list[str]:
        """List folders left by old versions and interrupted updates. Delete them only when no job uses the table."""
        referenced = {
            folder for folders in self._version().folders.values() for folder in folders
        }
        data = self.folder / "data"
        written = [
            f"data/{batch}/{name}"
            for batch in data.names()
            for name in _list_partition_folders(data / batch)
        ]
        return [
            f"{self.folder}/{folder}" for folder in written if folder not in referenced
        ]

    def _folders(self, partitions: Collection[str] | None) -> list[str]:
        folders = self._version().folders
        selected_partitions = folders if partitions is None else partitions
        return [
            folder
            for partition in sorted(selected_partitions)
            for folder in folders.get(partition, [])
        ]

    def _address(self) -> str:
        """Return the fully qualified path, since the catalog resolves relative paths against its warehouse."""
        return self.folder.qualified().path

    def _version(self) -> _Version:
        """Return the latest version. Version numbers are consecutive, so list once and then probe for newer ones."""
        versions = self.folder / "versions"
        if self._known.number == 0:
            manifest_files = [
                name for name in versions.names() if name.endswith(".json")
            ]
            self._known = (
                _Version(**versions.read_json(manifest_files[-1]))
                if manifest_files
                else self._known
            )
        while versions.contains(_version_file(self._known.number + 1)):
            self._known = _Version(
                **versions.read_json(_version_file(self._known.number + 1))
            )
        return self._known

    def _publish(
        self,
        base: _Version,
        df: DataFrame,
        dropped_partitions: Collection[str],
        idempotency_key: Step | None,
        in_place: bool = False,
    ) -> None:
        version_number = base.number + 1
        batch_path = f"data/{version_number}-{uuid.uuid4().hex[:12]}"
        if base.schema is not None:
            df = df.to(StructType.fromJson(base.schema))

        output_df = df.withColumn(_PARTITION_COLUMN, self._partition)
        buckets = base.buckets and BucketSpec(*base.buckets)
        if buckets:
            output_df = output_df.withColumn("_bucket", buckets.number())
            output_df = (
                output_df
                if in_place
                else output_df.hint("rebalance", _PARTITION_COLUMN, "_bucket")
            )
            buckets.write(
                output_df.drop("_bucket"),
                f"{self._address()}/{batch_path}",
                _PARTITION_COLUMN,
            )
        else:
            output_df = (
                output_df.hint("rebalance", _PARTITION_COLUMN)
                if self._divided
                else output_df
            )
            output_df.write.partitionBy(_PARTITION_COLUMN).parquet(
                f"{self.folder}/{batch_path}", compression=self._compression
            )

        folders = {
            name: list(paths)
            for name, paths in base.folders.items()
            if name not in dropped_partitions
        }
        for name in _list_partition_folders(self.folder / batch_path):
            folders.setdefault(
                unquote(name.removeprefix(f"{_PARTITION_COLUMN}=")), []
            ).append(f"{batch_path}/{name}")
        committed_keys = (
            {**base.steps, idempotency_key.name: idempotency_key.number}
            if idempotency_key
            else base.steps
        )
        version = _Version(
            version_number,
            base.schema or df.schema.toNullable().jsonValue(),
            folders,
            committed_keys,
            buckets,
        )
        (self.folder / "versions").create_json(
            _version_file(version_number), asdict(version)
        )


def _version_file(version_number: int) -> str:
    return f"{version_number:012d}.json"


def _list_partition_folders(batch_folder: Folder) -> list[str]:
    return [
        name
        for name in batch_folder.names()
        if name.startswith(f"{_PARTITION_COLUMN}=")
    ]
