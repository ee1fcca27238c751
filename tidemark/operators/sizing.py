"""Estimate source file sizes to tune query plans. The estimates affect performance only, never results."""

from __future__ import annotations

import math
from collections.abc import Sequence
from statistics import fmean
from urllib.parse import unquote

from pyspark.sql import DataFrame

from tidemark.sources.folders import Folder

# Source bytes per task in ``repartition_by_source_size``: the maximum, and the minimum worth running on an idle core.
TASK_BYTES = 4 << 20
_MIN_TASK_BYTES = 1 << 20

_MAX_SAMPLED_FILES = 128


def estimate_source_bytes(df: DataFrame) -> float:
    """Estimate the total size of the input files from an evenly spaced sample. Return 0 if there are no files."""
    files = sorted(df.inputFiles())
    if not files:
        return 0.0
    sampled_files = [
        unquote(file).rsplit("/", 1)
        for file in files[:: math.ceil(len(files) / _MAX_SAMPLED_FILES)]
    ]
    return len(files) * fmean(
        Folder(df.sparkSession, folder).size(name) for folder, name in sampled_files
    )


def repartition_by_source_size(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Repartition by ``keys``, scaling the partition count with the source size to keep each partition small.

    Use this for steps whose memory use far exceeds their input size. Adaptive query execution (AQE) only considers
    shuffle bytes, and would coalesce their partitions until a single task sorts gigabytes.
    """
    spark = df.sparkSession
    source_bytes = estimate_source_bytes(df)
    n_partitions = max(
        source_bytes / TASK_BYTES,
        min(source_bytes / _MIN_TASK_BYTES, spark.sparkContext.defaultParallelism),
        2,
    )
    return df.repartition(
        (
            math.ceil(n_partitions)
            if source_bytes
            else int(spark.conf.get("spark.sql.shuffle.partitions"))
        ),
        *keys,
    )
