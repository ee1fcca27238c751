"""Exact deduplication by sorting on content.

Texts are range-partitioned on sampled boundaries, each partition is sorted externally so that duplicates are
adjacent, and every text is compared in full with its neighbour. Equality is never decided by a hash alone.

Sampling whole texts would be far too expensive, so the partition key is a text's prefix, digest and id. The digest
spreads out texts with a common prefix, and the id spreads heavily duplicated texts over many partitions to avoid skew.
Runs that cross a partition boundary are merged by comparing the first and last text of every partition.
"""

from __future__ import annotations

from collections.abc import Callable
from itertools import chain, pairwise
from typing import Literal

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    broadcast,
    coalesce,
    col,
    count,
    desc_nulls_last,
    lit,
    lower,
    nullif,
    regexp_replace,
    sha2,
    struct,
    trim,
    unhex,
    when,
)
from pyspark.sql.types import StructType

from tidemark.llm.runtime import Batches, map_batches, store
from tidemark.operators.joins import lookup

Normaliser = Callable[[Column], Column]
KeepPolicy = Literal["smallest", "largest"]

_SPLITTER_BYTES = 32


def normalise_case_and_whitespace(text: Column) -> Column:
    """Lower-case and trim the text, and collapse each run of whitespace to a single space."""
    return lower(trim(regexp_replace(text, r"\s+", " ")))


def find_exact_duplicates(
    docs: DataFrame,
    normalise: Normaliser | None = None,
    keep: KeepPolicy = "smallest",
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return the id, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` of each input row.

    Among rows with equal normalised text, the one with the smallest or largest id is kept. Null text is treated as
    empty and null ids sort last. Exactly one row per group is kept, even if rows or ids are duplicated.
    Long texts are not truncated. Other columns are ignored, and empty input gives an empty result.
    """
    text = coalesce(col(text_col), lit(""))
    texts = docs.select(
        col(id_col).alias("id"), (normalise(text) if normalise else text).alias("text")
    )
    sorted_df = _sort_by_content(texts, col("text"), keep, payload=lit(True))
    members = _label_duplicate_groups(sorted_df)

    groups = members.groupBy("group").agg(
        F.max(when(col("kept"), col("id"))).alias("keep_id"),
        count("*").alias("group_size"),
    )
    return lookup(members, groups, ["group"]).select(
        col("id").alias(id_col),
        "keep_id",
        "group_size",
        "kept",
        lower(F.hex("digest")).alias("text_sha256"),
    )


def drop_exact_duplicates(
    docs: DataFrame,
    normalise: Normaliser | None = None,
    keep: KeepPolicy = "smallest",
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return the rows that ``find_exact_duplicates`` keeps, preserving all columns regardless of their names."""
    text = coalesce(col(text_col), lit(""))
    changed_text = (
        nullif(normalise(text), text) if normalise else lit(None).cast("string")
    )

    # The row already contains the original text, so only shuffle the normalised text when it differs.
    rows = docs.select(
        col(id_col).alias("id"), changed_text.alias("changed"), struct("*").alias("row")
    )
    sorted_df = _sort_by_content(
        rows, coalesce("changed", col("row")[text_col]), keep, payload=col("row")
    )
    return _label_duplicate_groups(sorted_df).filter("kept").select("payload.*")


def _sort_by_content(
    df: DataFrame, text: Column, keep: KeepPolicy, payload: Column
) -> DataFrame:
    if keep not in ("smallest", "largest"):
        raise ValueError(f"keep must be 'smallest' or 'largest', not {keep!r}")
    id_order = asc_nulls_last("id") if keep == "smallest" else desc_nulls_last("id")
    content = coalesce(text, lit("")).cast("binary")
    keyed_df = df.withColumns(
        {
            "head": content.substr(1, _SPLITTER_BYTES),
            "digest": unhex(sha2(content, 256)),
        }
    )
    sorted_df = keyed_df.repartitionByRange(
        "head", "digest", id_order
    ).sortWithinPartitions("head", "digest", content, id_order)
    return sorted_df.select(
        "id", "digest", payload.alias("payload"), content.alias("content")
    )


def _label_duplicate_groups(sorted_df: DataFrame) -> DataFrame:
    """Assign each row a duplicate ``group`` and flag the first row of each group as ``kept``."""
    schema = StructType(sorted_df.drop("content").schema.toNullable().fields)
    schema.add("run", "long").add("opens", "boolean").add("edge", "binary")
    runs = store(map_batches(sorted_df, _number_duplicate_runs, schema), "sorted")

    # Two rows per partition, so the broadcast size scales with the partition count, not the document count.
    boundaries = runs.filter(col("edge").isNotNull())
    run_mapping = boundaries.select(
        "run", F.min("run").over(Window.partitionBy("edge")).alias("first_run")
    ).distinct()
    group = coalesce("first_run", "run")
    return runs.join(broadcast(run_mapping), "run", "left").withColumns(
        {"group": group, "kept": col("opens") & (col("run") == group)}
    )


def _number_duplicate_runs(batches: Batches) -> Batches:
    """Number the runs of equal texts in a sorted partition. Only the first row of a run keeps its payload."""
    last_run_id = TaskContext.get().partitionId() << 32
    prev_content = None
    for batch, next_batch in pairwise(chain(filter(len, batches), [None])):
        content = batch["content"]
        is_run_start = np.empty(len(batch), bool)
        is_run_start[0] = prev_content is None or content[0] != prev_content
        is_run_start[1:] = pc.not_equal(content[1:], content[:-1]).to_numpy(
            zero_copy_only=False
        )
        is_boundary = np.zeros(len(batch), bool)
        is_boundary[0] = prev_content is None
        is_boundary[-1] |= next_batch is None

        run_ids = last_run_id + np.cumsum(is_run_start)
        row_indices = np.arange(len(batch))
        yield pa.record_batch(
            {
                "id": batch["id"],
                "digest": batch["digest"],
                "payload": batch["payload"].take(
                    pa.array(row_indices, mask=~is_run_start)
                ),
                "run": run_ids,
                "opens": is_run_start,
                "edge": content.take(pa.array(row_indices, mask=~is_boundary)),
            }
        )
        last_run_id = run_ids[-1]
        prev_content = content[-1]
