"""Find duplicate passages in a corpus and the document blocks that contain them.

A *window* is a fixed number of consecutive words. Comparing the fingerprints of all windows would shuffle one row per
word. However, identical windows have the same *anchor*, the minimum hash of their shorter n-grams, and adjacent
windows usually share it (winnowing; Schleimer, Wilkerson and Aiken 2003). Each *run* of windows with the same anchor
therefore becomes one row, and is confirmed as a duplicate if its fingerprint matches that of the anchor's first run.
Individual windows are compared only where an anchor appears in non-identical runs, such as at passage boundaries.

Documents are sorted by id and split into numbered blocks. A word's position (``place``) packs the block number into
the high bits and an increasing offset within the block into the low bits, so the minimum position of a fingerprint is
the first occurrence of that window.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    call_function,
    col,
    count,
    lit,
    min_by,
    shiftright,
    spark_partition_id,
)
from pyspark.sql.types import DataType, StructType

from tidemark.llm.arrays import (
    to_list_array,
    lengths_to_offsets,
    concat_ranges,
    run_lengths,
    run_starts,
    slice_texts,
)
from tidemark.llm.runtime import Batches, Workspace, map_batches
from tidemark.llm.words import Words, hash_words, ngram_hashes, splitmix64_in_place
from tidemark.operators.joins import lookup

_INDEX_BITS = 31
_BLOCK_NUMBERS = 1 << 63 - _INDEX_BITS

# Split long passages where the source position is a multiple of this value, so near-duplicates share most chunks.
_PASSAGE_WINDOWS = 128

_RUNS_SCHEMA = "key bigint, place bigint, n_windows int, fingerprint int"
_WINDOWS_SCHEMA = "key bigint, place bigint"
_PASSAGES_SCHEMA = "block bigint, first bigint, n_windows bigint"


class DocumentBlocks:
    """Rows with ``id`` and ``text`` columns, sorted by id (nulls last) and stored in blocks of about ``block_bytes``."""

    def __init__(
        self, workspace: Workspace, docs: DataFrame, window: int, block_bytes: int
    ) -> None:
        self.window = window
        self.id_type = docs.schema["id"].dataType
        self._workspace = workspace

        # Salt with the input partition id, so a skewed id is spread over as many ranges as it had partitions.
        sort_order = asc_nulls_last("id")
        num_partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        partitioned = (
            docs.withColumn("tie", spark_partition_id())
            .repartitionByRange(num_partitions, sort_order, "tie")
            .drop("tie")
        )
        schema = StructType(
            [*partitioned.schema, *StructType.fromDDL("block bigint, start bigint")]
        )
        assign_blocks = partial(
            _assign_block_numbers, block_bytes, _BLOCK_NUMBERS // num_partitions
        )
        self._rows = workspace.store(
            map_batches(
                partitioned.sortWithinPartitions(sort_order), assign_blocks, schema
            ),
            "blocks",
        )

    def beside(
        self,
        other_df: DataFrame,
        function: Callable[[pa.Table, pa.Table], pa.Table],
        schema: DataType | str,
    ) -> DataFrame:
        """Cogroup the documents with ``other_df`` by ``block`` and apply ``function`` to each group.

        Document rows have ``id``, ``text`` and ``start``, the position of the document's first word.
        """

        def apply_sorted(rows: pa.Table, other_rows: pa.Table) -> pa.Table:
            return function(rows.sort_by("start"), other_rows)

        return (
            self._rows.groupBy("block")
            .cogroup(other_df.groupBy("block"))
            .applyInArrow(apply_sorted, schema)
        )

    def recurring_passages(self) -> DataFrame:
        """Return passages covering every window in each ``block`` that also occurs at an earlier position.

        Words in ``passage`` are separated by single spaces, and all its windows first occur in ``source_id``.
        """
        wanted = self._repeated_passages(self._runs_with_shared_anchors())
        longest = (
            wanted.groupBy("first")
            .agg(F.max("n_words").alias("n_words"))
            .withColumn("block", _get_block_number("first"))
        )
        schema = StructType.fromDDL("first bigint, words string").add(
            "source_id", self.id_type
        )
        passage_texts = self._workspace.store(
            self.beside(longest, _extract_passage_text, schema), "passages"
        )
        passage = call_function(
            "substring_index", col("words"), lit(" "), col("n_words").cast("int")
        )
        return lookup(wanted, passage_texts, ["first"], "inner").select(
            "block", "source_id", passage.alias("passage")
        )

    def _runs_with_shared_anchors(self) -> DataFrame:
        """Return runs that share an anchor, with its ``first`` position. Duplicates of the first run are ``confirmed``."""
        fingerprint = col("fingerprint")
        with Workspace() as scratch:
            runs = map_batches(
                self._rows.select("start", "text"),
                partial(_find_anchored_runs, self.window),
                _RUNS_SCHEMA,
            )
            runs = scratch.store(runs, "runs")
            all_identical = (F.min(fingerprint) == F.max(fingerprint)).alias(
                "all_alike"
            )
            first_runs = scratch.store(
                _find_first_occurrences(
                    runs, min_by(fingerprint, "place").alias("model"), all_identical
                ),
                "anchors",
            )
            is_later = col("first") < col("place")
            is_confirmed = (is_later & (fingerprint == col("model"))).alias("confirmed")
            shared_runs = runs.join(first_runs, "key").filter(
                is_later | ~col("all_alike")
            )
            return self._workspace.store(
                shared_runs.select("place", "first", "n_windows", is_confirmed),
                "shared",
            )

    def _repeated_passages(self, runs: DataFrame) -> DataFrame:
        """Return the ``first`` position and ``n_words`` of the duplicate passages in each ``block``."""
        with Workspace() as scratch:
            unconfirmed_runs = runs.filter("NOT confirmed").withColumn(
                "block", _get_block_number("place")
            )
            windows = scratch.store(
                self.beside(
                    unconfirmed_runs,
                    partial(_expand_runs_to_windows, self.window),
                    _WINDOWS_SCHEMA,
                ),
                "windows",
            )
            duplicate_windows = windows.join(
                scratch.store(_find_first_occurrences(windows), "firsts"), "key"
            ).filter("first < place")
            repeats = (
                runs.filter("confirmed")
                .drop("confirmed")
                .union(duplicate_windows.select("place", "first", lit(1)))
            )
            passages = (
                repeats.withColumn("block", _get_block_number("place"))
                .groupBy("block")
                .applyInArrow(_merge_consecutive_windows, _PASSAGES_SCHEMA)
            )
            n_words = (col("n_windows") + self.window - 1).alias("n_words")
            return self._workspace.store(
                passages.select("block", "first", n_words), "wanted"
            )


def _get_block_number(position_col: str) -> Column:
    return shiftright(position_col, _INDEX_BITS)


def _find_first_occurrences(df: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Return the ``first`` position of each duplicate key. Partial aggregation reduces a hot key to one row per task."""
    key_stats = df.groupBy("key").agg(
        F.min("place").alias("first"), count("*").alias("places"), *extra_aggs
    )
    return key_stats.filter(col("places") > 1).drop("places")


def _assign_block_numbers(
    block_bytes: int, numbers_per_task: int, batches: Batches
) -> Batches:
    block = TaskContext.get().partitionId() * numbers_per_task
    for batch in batches:
        for chunk in slice_texts(batch["text"], block_bytes):
            rows = batch[chunk]
            max_words = pc.binary_length(rows["text"]).fill_null(0).to_numpy() // 2 + 1
            starts = (block << _INDEX_BITS) + lengths_to_offsets(max_words)[:-1]
            yield rows.append_column(
                "block", pa.repeat(block, len(rows))
            ).append_column("start", pa.array(starts))
            block += 1


def _hash_windows(
    words: Words, word_indices: np.ndarray, window: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return anchors and fingerprints for the windows starting at ``word_indices``. Two n-grams cover each window."""
    ngram_size = (window + 1) // 2
    hashes = ngram_hashes(
        hash_words(words.vocabulary)[words.codes], words.lengths, ngram_size
    )[ngram_size - 1 :]
    n_starts = max(len(words.codes) - window + 1, 0)
    anchors = reduce(
        np.minimum,
        (hashes[shift:][:n_starts] for shift in range(window - ngram_size + 1)),
    )
    prefix_hashes = hashes[word_indices]
    splitmix64_in_place(prefix_hashes)
    return (
        anchors[word_indices],
        prefix_hashes + hashes[word_indices + (window - ngram_size)],
    )


def _find_anchored_runs(window: int, batches: Batches) -> Batches:
    for batch in batches:
        for chunk in slice_texts(batch["text"]):
            words = Words.of(batch["text"][chunk])
            n_windows = np.maximum(words.lengths - window + 1, 0)
            anchors, fingerprints = _hash_windows(
                words,
                concat_ranges(lengths_to_offsets(words.lengths)[:-1], n_windows),
                window,
            )
            positions = concat_ranges(batch["start"][chunk].to_numpy(), n_windows)
            is_run_start = run_starts(anchors) | run_starts(
                positions - np.arange(len(positions))
            )
            start_indices = np.flatnonzero(is_run_start)
            lengths = run_lengths(is_run_start)

            fingerprints += concat_ranges(np.zeros_like(lengths), lengths).view(
                np.uint64
            )
            splitmix64_in_place(fingerprints)
            yield pa.record_batch(
                {
                    "key": anchors[start_indices].view(np.int64),
                    "place": positions[start_indices],
                    "n_windows": lengths.astype(np.int32),
                    "fingerprint": np.add.reduceat(fingerprints, start_indices).astype(
                        np.int32
                    ),
                }
            )


def _locate(
    rows: pa.Table, positions: np.ndarray
) -> tuple[np.ndarray, Words, np.ndarray]:
    """Return each position's row index, the words of only those rows, and each position's index into those words."""
    starts = rows["start"].to_numpy()
    row_indices = np.searchsorted(starts, positions, "right") - 1
    unique_indices, inverse = np.unique(row_indices, return_inverse=True)
    words = Words.of(rows["text"].take(unique_indices).combine_chunks())
    return (
        row_indices,
        words,
        lengths_to_offsets(words.lengths)[inverse] + positions - starts[row_indices],
    )


def _expand_runs_to_windows(window: int, rows: pa.Table, runs: pa.Table) -> pa.Table:
    positions = np.sort(
        concat_ranges(runs["place"].to_numpy(), runs["n_windows"].to_numpy())
    )
    _, words, word_indices = _locate(rows, positions)
    return pa.table(
        {
            "key": _hash_windows(words, word_indices, window)[1].view(np.int64),
            "place": positions,
        }
    )


def _merge_consecutive_windows(repeats: pa.Table) -> pa.Table:
    """Merge windows that are consecutive both in this block and at their first occurrence."""
    repeats = repeats.sort_by("place")
    positions, first_positions = (
        concat_ranges(repeats[name].to_numpy(), repeats["n_windows"].to_numpy())
        for name in ("place", "first")
    )
    indices = np.arange(len(positions))
    is_passage_start = (
        run_starts(positions - indices)
        | run_starts(first_positions - indices)
        | (first_positions % _PASSAGE_WINDOWS == 0)
    )
    first_positions, n_windows = np.unique(
        np.stack([first_positions[is_passage_start], run_lengths(is_passage_start)]),
        axis=1,
    )
    return pa.table(
        {
            "block": pa.repeat(repeats["block"][0], len(first_positions)),
            "first": first_positions,
            "n_windows": n_windows,
        }
    )


def _extract_passage_text(rows: pa.Table, wanted: pa.Table) -> pa.Table:
    (row_indices, words, word_indices), lengths = (
        _locate(rows, wanted["first"].to_numpy()),
        wanted["n_words"].to_numpy(),
    )
    passage_texts = pc.binary_join(
        to_list_array(
            words.vocabulary.take(words.codes[concat_ranges(word_indices, lengths)]),
            lengths,
        ),
        " ",
    )
    return pa.table(
        {
            "first": wanted["first"],
            "words": passage_texts,
            "source_id": rows["id"].take(row_indices),
        }
    )
