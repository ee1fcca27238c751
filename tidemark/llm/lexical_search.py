"""Batch BM25 ranking of a corpus for many queries (items), without indexing the corpus.

This is a reverse search: the items are indexed and broadcast, and each document's term counts are streamed through
that index. Each task keeps a bounded heap per item. Only the heaps are shuffled, never document texts or postings.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    count_if,
    desc,
    explode,
    floor,
    octet_length,
    row_number,
    spark_partition_id,
    xxhash64,
)

from tidemark.llm.arrays import to_list_array, unpack_list_array, slice_texts
from tidemark.llm.item_index import TopKDocuments, ItemIndex
from tidemark.llm.runtime import Batches, Workspace, map_batches, store
from tidemark.operators.frames import union_all
from tidemark.operators.prefix_sums import with_prefix_sum

_TERM_COUNTS_SCHEMA = "id bigint, length bigint, terms array<int>, counts array<bigint>"
_HITS_SCHEMA = pa.schema({"item": pa.int64(), "id": pa.int64(), "score": pa.int64()})

# Bytes that each entry in an item's heap counts towards the index size.
_HEAP_ENTRY_BYTES = 16

# Heaps are first merged in groups of this many tasks, so no single merge receives an item's heaps from every task.
_MERGE_TASKS = 1024


@dataclass(frozen=True)
class Bm25:
    """BM25 in integer arithmetic, so that scores and ties do not depend on summation order.

    Given N non-empty documents with L terms in total, a term with document frequency df has weight
    floor(1000 ln((2N + 2) / (2 df + 1))). If it occurs tf times in a document of n terms, it contributes its weight
    times 10^9 tf div (1000 tf + ``k1_tenths`` m), where m is 100 - ``b_percent`` + ``b_percent`` n N div L.
    """

    k1_tenths: int = 12
    b_percent: int = 25

    def __post_init__(self) -> None:
        if self.k1_tenths < 0 or not 0 <= self.b_percent <= 100:
            raise ValueError(
                "k1_tenths must not be negative and b_percent must lie between 0 and 100"
            )


@dataclass(frozen=True)
class _CorpusStatistics:
    """Corpus-wide statistics needed for BM25 scoring."""

    formula: Bm25
    documents: int
    terms: int
    weights: np.ndarray

    @classmethod
    def gather(
        cls, formula: Bm25, term_counts: DataFrame, n_terms: int
    ) -> _CorpusStatistics:
        n_docs, total_terms = term_counts.agg(
            count_if(col("length") > 0), F.sum("length")
        ).first()
        weights = np.zeros(n_terms, np.int64)
        for term, doc_freq in (
            term_counts.select(explode("terms").alias("term"))
            .groupBy("term")
            .count()
            .collect()
        ):
            weights[term] = math.floor(
                1000 * math.log((2 * n_docs + 2) / (2 * doc_freq + 1))
            )
        return cls(formula, n_docs, total_terms or 1, weights)

    def impacts(
        self,
        terms: np.ndarray,
        counts: np.ndarray,
        sizes: np.ndarray,
        lengths: list[int],
    ) -> np.ndarray:
        """Return the score contribution of each term in each document."""
        b = self.formula.b_percent
        norms = np.array(
            [100 - b + b * length * self.documents // self.terms for length in lengths],
            np.int64,
        )
        saturated_tf = (
            10**9
            * counts
            // (1000 * counts + self.formula.k1_tenths * np.repeat(norms, sizes))
        )
        return self.weights[terms] * saturated_tf


@dataclass(frozen=True)
class LexicalSearch:
    """Finds the ``top`` highest-scoring documents for each item.

    A broadcast index holds at most ``index_bytes`` of items, plus one item. Larger item sets are searched in multiple
    passes over the corpus, with the same result.
    """

    top: int = 20
    formula: Bm25 = Bm25()
    index_bytes: int = 8 << 20

    def __post_init__(self) -> None:
        if min(self.top, self.index_bytes) < 1:
            raise ValueError("top and index_bytes must be positive")

    def search(
        self,
        docs: DataFrame,
        items: DataFrame,
        id_col: str = "doc_id",
        text_col: str = "text",
        item_id_col: str = "item_id",
        item_text_col: str = "text",
    ) -> DataFrame:
        """Return the exact top documents with a positive score, as item id, ``rank``, document id and ``score``.

        Terms are runs of ASCII letters, digits and non-ASCII characters, with A-Z lower-cased. Texts are never
        truncated. A term repeated in an item counts once per occurrence. Document ids are integers, and ties are
        broken by ascending id, nulls last.

        A null or empty text has no terms and never matches. Every row of ``docs`` is a document, including
        duplicates. Rows of ``items`` are deduplicated; different texts with the same id, including a null id, are
        ranked separately. Other columns are ignored, and the result is empty if either input is empty.
        """
        texts = docs.select(
            col(id_col).cast("bigint").alias("id"), col(text_col).alias("text")
        )
        queries = items.select(
            col(item_id_col).alias("item_id"), col(item_text_col).alias("text")
        )
        queries = queries.filter(col("text") != "").distinct()
        item_bytes = octet_length("text") + self.top * _HEAP_ENTRY_BYTES
        with Workspace() as workspace:
            numbered = with_prefix_sum(
                queries, [], [xxhash64("text")], item_bytes, workspace.store
            )
            numbered = workspace.store(
                numbered.withColumnRenamed("offset", "item"), "items"
            )
            starts = range(
                0, (numbered.agg(F.max("item")).first()[0] or 0) + 1, self.index_bytes
            )
            blocks = [
                numbered.filter(
                    col("item").between(start, start + self.index_bytes - 1)
                )
                for start in starts
            ]
            hits = union_all(
                [self._best_of_tasks(workspace, texts, block) for block in blocks]
            )
            ranked = self._leading(hits, "item").join(
                numbered.select("item", "item_id"), "item"
            )
            result = ranked.select(
                col("item_id").alias(item_id_col),
                "rank",
                col("id").alias(id_col),
                "score",
            )
            return store(result, "ranked")

    def _best_of_tasks(
        self, workspace: Workspace, texts: DataFrame, items: DataFrame
    ) -> DataFrame:
        """Search one block of items in a single corpus scan, reusing the term counts for statistics and scoring."""
        sc = texts.sparkSession.sparkContext
        block = items.select("item", "text").toArrow()
        local_index = ItemIndex(block["text"].combine_chunks())
        index = sc.broadcast(local_index)
        with Workspace() as scratch:
            counts = scratch.store(
                map_batches(texts, partial(_count_terms, index), _TERM_COUNTS_SCHEMA),
                "term-counts",
            )
            statistics = sc.broadcast(
                _CorpusStatistics.gather(self.formula, counts, local_index.n_terms)
            )
            find_hits = partial(
                _find_top_hits, index, statistics, block["item"].to_pylist(), self.top
            )
            heaps = map_batches(
                counts, find_hits, "item bigint, id bigint, score bigint"
            )
            heaps = heaps.withColumn(
                "tasks", floor(spark_partition_id() / _MERGE_TASKS)
            )
            merged = workspace.store(
                self._leading(heaps, "item", "tasks").select(*_HITS_SCHEMA.names),
                "hits",
            )
        index.destroy()
        statistics.destroy()
        return merged

    def _leading(self, hits: DataFrame, *group: str) -> DataFrame:
        rank_window = Window.partitionBy(*group).orderBy(
            desc("score"), asc_nulls_last("id")
        )
        return hits.withColumn("rank", row_number().over(rank_window)).filter(
            col("rank") <= self.top
        )


def _count_terms(index: Broadcast[ItemIndex], batches: Batches) -> Batches:
    for batch in batches:
        for chunk in slice_texts(batch["text"]):
            term_freqs, lengths = index.value.count(batch["text"][chunk])
            terms, counts = (
                to_list_array(flat, term_freqs.sizes)
                for flat in (term_freqs.terms, term_freqs.counts)
            )
            yield pa.record_batch(
                {
                    "id": batch["id"][chunk],
                    "length": lengths,
                    "terms": terms,
                    "counts": counts,
                }
            )


def _find_top_hits(
    index: Broadcast[ItemIndex],
    statistics: Broadcast[_CorpusStatistics],
    items: list[int],
    top: int,
    batches: Batches,
) -> Batches:
    top_docs = TopKDocuments(len(items), top)
    for batch in batches:
        (terms, sizes), (counts, _) = unpack_list_array(
            batch["terms"]
        ), unpack_list_array(batch["counts"])
        impacts = statistics.value.impacts(
            terms, counts, sizes, batch["length"].to_pylist()
        )
        for chunk, scores in index.value.scores(terms, impacts, sizes):
            top_docs.offer(batch["id"][chunk], scores)
    hits = [
        {"item": items[position], "id": doc_id, "score": score}
        for position, doc_id, score in top_docs
    ]
    yield pa.RecordBatch.from_pylist(hits, _HITS_SCHEMA)
