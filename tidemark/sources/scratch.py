"""Materialize intermediate results in the cluster's shared checkpoint folder so they survive executor loss."""

from __future__ import annotations

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from tidemark.sources.folders import Folder, TemporaryFolder

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"


def scratch_folder(spark: SparkSession, purpose: str) -> TemporaryFolder:
    """Return a new temporary folder, accessible to all executors for the lifetime of the application."""
    return TemporaryFolder(
        Folder(spark, _get_checkpoint_root(spark)), f"tidemark-{purpose}"
    )


def materialize(rows: DataFrame, purpose: str) -> DataFrame:
    """Evaluate ``rows`` once by writing it to Parquet in a scratch folder and reading it back.

    This truncates the lineage and gives the optimizer accurate size statistics for choosing broadcast joins.
    """
    return scratch_folder(rows.sparkSession, purpose).overwrite_parquet(rows)


@contextmanager
def materialized(
    rows: DataFrame, purpose: str, spark: SparkSession | None = None
) -> Iterator[DataFrame]:
    """Like ``materialize``, but clean up on exit so that long-running jobs do not leak a table per batch.

    The yielded DataFrame is bound to ``spark``, which defaults to the session of ``rows``.
    """
    folder = scratch_folder(spark or rows.sparkSession, purpose)
    try:
        yield folder.overwrite_parquet(rows)
    finally:
        folder.discard()


def _get_checkpoint_root(spark: SparkSession) -> str:
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_DIR_KEY, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if spark.sparkContext.master.split("[")[0] == "local":
        return tempfile.gettempdir()
    raise RuntimeError(
        f"set {CHECKPOINT_DIR_KEY} to a folder that every executor can reach"
    )
