"""Utilities for running Python on executors and materializing an operator's intermediate tables."""

from __future__ import annotations

import io
import zipfile
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from contextvars import ContextVar
from functools import cache
from importlib import resources
from importlib.resources.abc import Traversable

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf
from pyspark.sql.types import DataType

from tidemark.llm.arrays import slice_texts
from tidemark.sources.folders import TemporaryFolder
from tidemark.sources.scratch import scratch_folder

_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

Batches = Iterator[pa.RecordBatch]

_result_holder: ContextVar[Workspace | None] = ContextVar("result_holder", default=None)


@cache
def prepare(spark: SparkSession) -> None:
    """Ship this package to the executors and set a small Arrow batch size unless one is already configured."""
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as zip_file:
        for name, source in _iter_module_sources(
            resources.files("tidemark"), "tidemark"
        ):
            zip_file.writestr(name, source)
    folder = scratch_folder(spark, "package")
    name = f"{folder.path.rpartition('/')[2]}.zip"
    folder.create_file(name, buffer.getvalue())
    spark.sparkContext.addPyFile(f"{folder}/{name}")

    if spark.conf.get(_BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(_BATCH_BYTES_SETTING, "4m")


def _iter_module_sources(folder: Traversable, path: str) -> Iterator[tuple[str, bytes]]:
    for entry in folder.iterdir():
        if entry.is_dir():
            yield from _iter_module_sources(entry, f"{path}/{entry.name}")
        elif entry.name.endswith(".py"):
            yield f"{path}/{entry.name}", entry.read_bytes()


def map_batches(
    rows: DataFrame, function: Callable[[Batches], Batches], schema: DataType | str
) -> DataFrame:
    """Call ``mapInArrow`` after making this package available on the executors."""
    prepare(rows.sparkSession)
    return rows.mapInArrow(function, schema)


def make_text_udf(
    spark: SparkSession, function: Callable[..., pa.Array], result: DataType | str
) -> Callable[..., Column]:
    """Create a UDF from a function of Arrow arrays whose first argument is the text column.

    The function receives about 1 MB of text per call, which bounds its memory usage.
    """
    prepare(spark)

    def apply_in_chunks(*columns: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                function(*(column[chunk] for column in columns))
                for chunk in slice_texts(columns[0])
            ]
        )

    # Mark the UDF as nondeterministic so Spark does not duplicate the call in every filter on its result.
    return arrow_udf(apply_in_chunks, result).asNondeterministic()


def store(rows: DataFrame, label: str) -> DataFrame:
    """Materialize ``rows`` in the shared scratch folder.

    The data is kept until the application ends, unless this is called inside ``Workspace.holding_results``.
    """
    if workspace := _result_holder.get():
        return workspace.store(rows, label)
    return _write_and_reload(rows, scratch_folder(rows.sparkSession, label), {})


class Workspace:
    """Context manager that materializes temporary tables and deletes them on exit."""

    def __init__(self, parquet_options: Mapping[str, str] | None = None) -> None:
        self._options = parquet_options or {}
        self._folders: list[TemporaryFolder] = []

    def store(self, rows: DataFrame, label: str) -> DataFrame:
        folder = scratch_folder(rows.sparkSession, label)
        self._folders.append(folder)
        return _write_and_reload(rows, folder, self._options)

    def replace(self, rows: DataFrame, label: str) -> DataFrame:
        """Materialize ``rows``, then delete this workspace's earlier tables. ``rows`` may depend on those tables."""
        materialized = self.store(rows, label)
        while len(self._folders) > 1:
            self._folders.pop(0).discard()
        return materialized

    @contextmanager
    def holding_results(self) -> Iterator[None]:
        """Make this workspace also own the tables backing the results of operators called in this context."""
        token = _result_holder.set(self)
        try:
            yield
        finally:
            _result_holder.reset(token)

    def __enter__(self) -> Workspace:
        return self

    def __exit__(self, *_: object) -> None:
        for folder in self._folders:
            folder.discard()


def _write_and_reload(
    rows: DataFrame, folder: TemporaryFolder, options: Mapping[str, str]
) -> DataFrame:
    with releasing_shuffles(rows.sparkSession):
        rows.write.options(**options).parquet(
            folder.path, mode="overwrite", compression="zstd"
        )
    return rows.sparkSession.read.schema(rows.schema).parquet(folder.path)


@contextmanager
def releasing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Delete shuffle files as each action in this context finishes, instead of waiting for garbage collection.

    An operator's peak disk usage is then that of its largest step rather than the sum of all steps.
    """
    was_disabled = spark.conf.get(_SHUFFLE_CLEANUP_SETTING) == "false"
    if was_disabled:
        spark.conf.set(_SHUFFLE_CLEANUP_SETTING, "true")
    try:
        yield
    finally:
        if was_disabled:
            spark.conf.set(_SHUFFLE_CLEANUP_SETTING, "false")
