"""Compute exact corpus-wide counts of hashed n-grams and return them to the documents that contain them.

A corpus has nearly as many distinct n-grams as words, so both broadcasting the counts and joining them row by row
are too expensive. Documents are therefore stored in blocks. Each block sends its distinct keys, sorted and packed,
to the aggregation nodes that own their key ranges. A node sums the counts it receives and replies with counts only,
in request order.

No block or node sends requests to more than ``fan_out`` nodes. A larger corpus adds a hop, in which each node merges
the requests of a few senders and forwards the result. This keeps messages large and per-node data small at any
scale, and even a hot key that occurs in every document reaches a node only once per sender.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import count

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrays_zip, col, inline, lit
from pyspark.sql.types import ArrayType, DataType, StructType

from tidemark.llm.arrays import (
    lengths_to_offsets,
    pack,
    run_lengths,
    run_starts,
    segment_sums,
    slice_texts,
    unpack,
)
from tidemark.llm.runtime import Batches, Workspace, map_batches
from tidemark.llm.words import Words, hash_words
from tidemark.operators.frames import union_all

_REQUEST_SCHEMA = "node bigint, sender bigint, keys binary, counts binary"
_REPLY_SCHEMA = "node bigint, sender bigint, elsewhere binary, n_keys bigint"


@dataclass(frozen=True)
class PartitionConfig:
    """Partitioning settings. These do not affect the results."""

    block_bytes: int = 5 << 20
    node_keys: int = 1_000_000
    fan_out: int = 256


@dataclass(frozen=True)
class DocumentBlock:
    """A block of documents, with their caller-supplied ``tags``, word ``hashes`` and ``lengths`` in words."""

    tags: pa.Array
    hashes: np.ndarray
    lengths: np.ndarray

    @classmethod
    def read(cls, blocks: pa.Table | pa.RecordBatch, row: int) -> DocumentBlock:
        vocabulary = np.frombuffer(blocks["vocabulary"][row].as_py(), np.uint64)
        hashes = vocabulary[unpack(blocks["codes"][row].as_py())]
        return cls(
            blocks["tags"][row].values, hashes, blocks["lengths"][row].values.to_numpy()
        )


# Returns a block's distinct keys in ascending order, and the block's partial count for each key.
BlockCounter = Callable[[DocumentBlock], tuple[np.ndarray, np.ndarray]]


class Corpus:
    """Documents tokenized into words, lowercased (ASCII only) and materialized once in a workspace."""

    def __init__(
        self,
        workspace: Workspace,
        docs: DataFrame,
        tag: Column,
        text: Column,
        layout: PartitionConfig,
    ) -> None:
        tagged = docs.select(tag.alias("tag"), text.alias("text"))
        self.tag_type = tagged.schema.toNullable()["tag"].dataType
        schema = StructType.fromDDL(
            "node bigint, vocabulary binary, codes binary, lengths array<bigint>"
        )
        schema.add("tags", ArrayType(self.tag_type))
        self._blocks = workspace.store(
            map_batches(tagged, partial(_to_blocks, layout.block_bytes), schema),
            "blocks",
        )
        self._workspace = workspace

        estimated_keys = self.documents().agg(F.sum(col("length") + 1)).first()[0] or 1
        self._fan_outs = _fan_outs(
            math.ceil(estimated_keys / layout.node_keys), layout.fan_out
        )

    def documents(self) -> DataFrame:
        """Return each document's ``tag`` and its ``length`` in words."""
        return self._blocks.select(inline(arrays_zip("tags", "lengths"))).toDF(
            "tag", "length"
        )

    def count(self, counter: BlockCounter) -> DataFrame:
        """Sum the partial counts of all blocks for use in ``map``. ``n_keys`` sums to the number of keys counted."""
        n_ranges = self._fan_outs[0]
        n_groups = math.prod(self._fan_outs[1:])

        def build_requests(batches: Batches) -> Batches:
            for batch in batches:
                for row, block_id in enumerate(batch["node"].to_pylist()):
                    yield from _partition_requests(
                        block_id,
                        *counter(DocumentBlock.read(batch, row)),
                        n_ranges,
                        n_groups,
                    ).to_batches()

        replies = _resolve_requests(
            map_batches(self._blocks, build_requests, _REQUEST_SCHEMA),
            n_ranges,
            self._fan_outs[1:],
        )
        return self._workspace.store(replies, "counts")

    def map(
        self,
        counts: Sequence[DataFrame],
        function: Callable[..., pa.Table],
        schema: DataType | str,
    ) -> DataFrame:
        """Call ``function`` with each block and, for each of ``counts``, its keys' totals across all other blocks."""
        replies = union_all(
            df.withColumn("count", lit(count_id)) for count_id, df in enumerate(counts)
        )
        count_ids = range(len(counts))

        def apply_to_block(block: pa.Table, replies: pa.Table) -> pa.Table:
            reply_count_ids = replies["count"].to_numpy()
            return function(
                DocumentBlock.read(block, 0),
                *(
                    _concat_replies(replies.filter(reply_count_ids == i))
                    for i in count_ids
                ),
            )

        return (
            self._blocks.groupBy("node")
            .cogroup(replies.groupBy("node"))
            .applyInArrow(apply_to_block, schema)
        )


def _to_blocks(block_bytes: int, batches: Batches) -> Batches:
    partition_id = TaskContext.get().partitionId()
    block_numbers = count()
    for batch in batches:
        for chunk in slice_texts(batch["text"], block_bytes):
            words = Words.of(batch["text"][chunk], lower_case=True)
            yield pa.record_batch(
                {
                    "node": [partition_id << 32 | next(block_numbers)],
                    "vocabulary": [hash_words(words.vocabulary).tobytes()],
                    "codes": [pack(words.codes)],
                    "lengths": [words.lengths],
                    "tags": pa.ListArray.from_arrays(
                        [0, len(words.lengths)], batch["tag"][chunk]
                    ),
                }
            )


def _fan_outs(n_nodes: int, max_fan_out: int) -> list[int]:
    """Return equal per-hop fan-outs that reach ``n_nodes`` nodes in the fewest hops."""
    hops = next(hops for hops in count(1) if max_fan_out**hops >= n_nodes)
    return [math.ceil(n_nodes ** (1 / hops))] * hops


def _resolve_requests(
    requests: DataFrame, n_ranges: int, fan_outs: Sequence[int]
) -> DataFrame:
    if not fan_outs:
        return requests.groupBy("node").applyInArrow(
            lambda asked: _build_replies(asked, None), _REPLY_SCHEMA
        )
    n_subranges = n_ranges * fan_outs[0]
    n_groups = math.prod(fan_outs[1:])

    def forward(asked: pa.Table) -> pa.Table:
        keys, totals, _, _ = _merge_counts(asked)
        return _partition_requests(
            asked["node"][0].as_py(), keys, totals, n_subranges, n_groups, spread=False
        )

    replies = _resolve_requests(
        requests.groupBy("node").applyInArrow(forward, _REQUEST_SCHEMA),
        n_subranges,
        fan_outs[1:],
    )
    requests_by_node = requests.toDF(*requests.columns).groupBy("node")
    return requests_by_node.cogroup(replies.groupBy("node")).applyInArrow(
        _build_replies, _REPLY_SCHEMA
    )


def _partition_requests(
    sender: int,
    keys: np.ndarray,
    counts: np.ndarray,
    n_ranges: int,
    n_groups: int,
    spread: bool = True,
) -> pa.Table:
    """Build one request per key range, routed to the node that owns that range for the sender's group."""
    group = (xxhash.xxh3_64_intdigest(str(sender)) if spread else sender) % n_groups
    key_range = (keys >> np.uint64(32)) * np.uint64(n_ranges) >> np.uint64(32)
    starts = np.flatnonzero(run_starts(key_range))
    chunks = list(map(slice, starts, [*starts[1:], len(keys)]))
    return pa.table(
        {
            "node": key_range[starts].astype(np.int64) * n_groups + group,
            "sender": np.full(len(chunks), sender),
            "keys": pa.array(
                [pack(np.diff(keys[chunk], prepend=np.uint64(0))) for chunk in chunks],
                pa.binary(),
            ),
            "counts": pa.array([pack(counts[chunk]) for chunk in chunks], pa.binary()),
        }
    )


def _merge_counts(
    asked: pa.Table,
) -> tuple[np.ndarray, np.ndarray, np.ndarray, list[np.ndarray]]:
    """Return the distinct keys, their totals, each requested key's index among them, and the per-request counts."""
    keys = np.concatenate(
        [np.cumsum(unpack(deltas, np.uint64)) for deltas in asked["keys"].to_pylist()]
    )
    request_counts = [unpack(counts) for counts in asked["counts"].to_pylist()]
    order = np.argsort(keys, kind="stable")
    keys = keys[order]
    starts = run_starts(keys)
    inverse = np.empty(len(keys), np.int64)
    inverse[order] = np.cumsum(starts) - 1
    return (
        keys[starts],
        segment_sums(np.concatenate(request_counts)[order], run_lengths(starts)),
        inverse,
        request_counts,
    )


def _build_replies(asked: pa.Table, answered: pa.Table | None) -> pa.Table:
    _, totals, inverse, request_counts = _merge_counts(asked)
    n_keys = np.zeros(len(request_counts), np.int64)
    if answered is None:
        n_keys[0] = np.count_nonzero(totals)
    else:
        n_keys[0] = answered["n_keys"].to_numpy().sum()
        totals += _concat_replies(answered)

    # Attach n_keys to the reply for the lowest sender id so that task retries are deterministic.
    senders = asked["sender"].to_numpy()
    request_totals = np.split(
        totals[inverse],
        lengths_to_offsets(np.array([len(counts) for counts in request_counts]))[1:-1],
    )
    return pa.table(
        {
            "node": senders,
            "sender": asked["node"],
            "elsewhere": [
                pack(total - counts)
                for total, counts in zip(request_totals, request_counts)
            ],
            "n_keys": np.roll(n_keys, senders.argmin()),
        }
    )


def _concat_replies(replies: pa.Table) -> np.ndarray:
    packed = replies.sort_by("sender")["elsewhere"].to_pylist()
    return np.concatenate([np.zeros(0, np.int64), *map(unpack, packed)])
