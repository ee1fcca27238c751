"""Parse formatted conversations to verify that no turn was dropped, modified or incorrectly masked."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import batched, chain, groupby

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    concat,
    length,
    lit,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    sha2,
    size,
    struct,
    transform,
    when,
)

from tidemark.llm.runtime import Batches, map_batches

_COUNT_COLUMNS = ("n_turns", "loss_chars", "formatted_chars")
_HASHED_COLUMNS = ("turns", "loss")


def unescape(text: Column) -> Column:
    return regexp_replace(text, r"(?s)\\(.)", "$1")


def extract_span_texts(text: Column, spans: Column) -> Column:
    """Extract and unescape the substring covered by each span."""
    return transform(
        spans,
        lambda span: unescape(
            text.substr(span["start"] + 1, span["end"] - span["start"])
        ),
    )


def parse_instruction_turns(text: Column) -> Column:
    """Parse ``INSTRUCTION_FORMAT`` text into the ``role`` and ``text`` of each turn, using only its control strings."""

    def parse_turn(turn: Column) -> Column:
        other_role = regexp_extract(turn, r"(?s)^\[ROLE\](.*?)\[/ROLE\]", 1)
        role = (
            when(turn.startswith("[INST]"), "user")
            .when(turn.startswith("[ROLE]"), other_role)
            .otherwise("assistant")
        )
        content = regexp_replace(turn, r"(?s)^(\[INST\]|\[ROLE\].*?\[/ROLE\])", "")
        return struct(unescape(role).alias("role"), unescape(content).alias("text"))

    return transform(
        regexp_extract_all(text, lit(r"(?s)(?:<s>)?(.*?)(?:\[/INST\]|</s>)")),
        parse_turn,
    )


def compute_conversation_digests(
    formatted: DataFrame, id_col: str = "conv_id"
) -> DataFrame:
    """Compute one row of digests per ``INSTRUCTION_FORMAT`` conversation, using only its formatted text and spans.

    ``turns_sha256`` hashes the role and text of all ``n_turns`` turns, each followed by a line feed. ``loss_sha256``
    hashes the ``loss_chars`` unescaped code points in the loss spans. ``formatted_chars`` is the formatted text length.
    """
    lines = transform(
        "read", lambda turn: concat(turn["role"], lit("\n"), turn["text"], lit("\n"))
    )
    parts = formatted.withColumn(
        "read", parse_instruction_turns(F.col("text"))
    ).withColumns(
        {
            "turns": array_join(lines, ""),
            "loss": array_join(
                extract_span_texts(F.col("text"), F.col("loss_spans")), ""
            ),
        }
    )

    # Shuffle text only for multi-part conversations, whose parts must be fed to a single hasher in order.
    parts = parts.select(
        F.col(id_col).alias("id"),
        "part",
        size("read").cast("bigint").alias("n_turns"),
        sha2("turns", 256).alias("turns_sha256"),
        length("loss").cast("bigint").alias("loss_chars"),
        sha2("loss", 256).alias("loss_sha256"),
        length("text").cast("bigint").alias("formatted_chars"),
        *(
            when(F.col("n_parts") > 1, F.col(name)).alias(name)
            for name in _HASHED_COLUMNS
        ),
    )
    schema = parts.drop("part", *_HASHED_COLUMNS).schema.toNullable()
    sorted_parts = parts.repartition("id").sortWithinPartitions("id", "part")
    return map_batches(
        sorted_parts, _merge_conversation_parts, schema
    ).withColumnRenamed("id", id_col)


def _merge_conversation_parts(batches: Batches) -> Batches:
    if (first_batch := next(batches, None)) is None:
        return
    schema = pa.schema(
        (col.name, col.type)
        for col in first_batch.schema
        if col.name not in ("part", *_HASHED_COLUMNS)
    )
    rows = chain.from_iterable(
        batch.to_pylist() for batch in chain([first_batch], batches)
    )
    for digests in batched(
        (
            _hash_conversation(parts)
            for _, parts in groupby(rows, lambda row: row["id"])
        ),
        10_000,
    ):
        yield pa.RecordBatch.from_pylist(list(digests), schema)


def _hash_conversation(parts: Iterator[dict]) -> dict:
    merged = next(parts)
    if merged["turns"] is None:
        return merged
    hashers = {
        name: hashlib.sha256(merged.pop(name).encode()) for name in _HASHED_COLUMNS
    }
    for part in parts:
        merged |= {name: merged[name] + part[name] for name in _COUNT_COLUMNS}
        for name, hasher in hashers.items():
            hasher.update(part[name].encode())
    return merged | {
        f"{name}_sha256": hasher.hexdigest() for name, hasher in hashers.items()
    }
