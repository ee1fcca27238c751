"""Format conversations for training using a compiled chat template."""

from __future__ import annotations

import re
from collections.abc import Callable, Mapping
from dataclasses import dataclass, field
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    floor,
    lit,
    row_number,
    shiftright,
    shiftrightunsigned,
    sort_array,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from tidemark.llm.runtime import Batches, map_batches, store
from tidemark.llm.template_compiler import CompiledTemplate
from tidemark.operators.joins import lookup

_SPANS_TYPE = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))


@dataclass(frozen=True)
class ChatFormat:
    """A chat template, its reserved ``control_strings``, and the constants it references.

    Each message has a ``role`` and a ``content``. Both are escaped so that input text cannot inject a turn: backslashes
    are doubled, and control strings get a backslash after their first character. ``chat_audit.unescape`` reverses this.
    """

    template: str
    control_strings: tuple[str, ...]
    constants: Mapping[str, str | int | bool | None] = field(default_factory=dict)

    def __post_init__(self) -> None:
        if any(len(control) < 2 or "\\" in control for control in self.control_strings):
            raise ValueError(
                "a control string needs two characters or more, and no backslash"
            )
        self.compile()

    def compile(self) -> CompiledTemplate:
        return CompiledTemplate(self.template, self.constants)

    def escaper(self) -> Callable[[str], str]:
        patterns = [
            f"{re.escape(control[0])}(?={re.escape(control[1:])})"
            for control in self.control_strings
        ]
        return partial(re.compile("|".join([r"\\", *patterns])).sub, r"\g<0>\\")


INSTRUCTION_FORMAT = ChatFormat(
    """
    {{- bos_token }}
    {%- for message in messages %}
        {%- if message.role == "user" %}
            {{- "[INST]" ~ message.content ~ "[/INST]" }}
        {%- elif message.role == "assistant" %}
            {%- generation %}{{ message.content }}{% endgeneration %}{{ eos_token }}
        {%- else %}
            {{- "[ROLE]" ~ message.role ~ "[/ROLE]" ~ message.content ~ eos_token }}
        {%- endif %}
    {%- endfor -%}
    """,
    control_strings=("<s>", "</s>", "[INST]", "[/INST]", "[ROLE]", "[/ROLE]"),
    constants={"bos_token": "<s>", "eos_token": "</s>"},
)


def format_conversations(
    turns: DataFrame,
    chat_format: ChatFormat = INSTRUCTION_FORMAT,
    part_turns: int = 1024,
    id_col: str = "conv_id",
    turn_col: str = "turn",
    role_col: str = "role",
    text_col: str = "text",
) -> DataFrame:
    """Render conversations as rows of id, ``part``, ``n_parts``, ``n_turns``, ``text`` and ``loss_spans``.

    A conversation produces one row unless its turn numbers cross a multiple of ``part_turns``. It is then split into
    parts, numbered from 0, so that no task has to hold an arbitrarily long conversation. Concatenating the parts in
    order gives the full text. Spans are zero-based, end-exclusive code point offsets within their part.

    Null texts and roles become empty strings. Null turn numbers sort last, ties are broken by a hash of role and text,
    and duplicate rows are kept as repeated turns. Rows with a null id form one conversation. Other columns are ignored,
    and empty input returns an empty result. Long turns are never split: if the template builds a value of more than
    2^27 characters, the sandbox rejects it and the job fails.
    """
    role, content = (coalesce(col(name), lit("")) for name in (role_col, text_col))
    rows = turns.select(
        struct(
            col(id_col).alias("id"), floor(col(turn_col) / part_turns).alias("number")
        ).alias("page"),
        col(turn_col).alias("turn"),
        shiftrightunsigned(xxhash64(role, content), 32).alias("tie"),
        role.alias("role"),
        content.alias("content"),
    )

    # A page can exceed part_turns only if turn numbers repeat. Split such pages by turn and hash range.
    oversized = (
        rows.groupBy("page")
        .agg(ceil(count("*") / part_turns).alias("cuts"))
        .filter("cuts > 1")
    )
    bucket = when(
        col("cuts") > 1, struct("turn", shiftright(col("tie") * col("cuts"), 32))
    )
    rows = lookup(rows, store(oversized, "crowded"), ["page"]).withColumn(
        "key", struct("page.*", bucket.alias("cut"))
    )

    conversation_window = Window.partitionBy("key.id")
    running_window = conversation_window.orderBy(
        asc_nulls_last("key.number"), "key.cut"
    )
    part_offsets = (
        rows.groupBy("key")
        .count()
        .select(
            "key",
            (row_number().over(running_window) - 1).alias("part"),
            count("*").over(conversation_window).cast("int").alias("n_parts"),
            (F.sum("count").over(running_window) - col("count")).alias("before"),
            F.sum("count").over(conversation_window).alias("total"),
        )
    )
    messages = sort_array(collect_list(struct("turn", "tie", "role", "content")))
    parts = (
        rows.groupBy("key").agg(messages.alias("messages")).join(part_offsets, "key")
    )
    parts = parts.withColumn("id", col("key.id")).drop("key")

    schema = StructType.fromDDL(
        "part int, n_parts int, n_turns bigint, text string, loss_spans array<struct<start: int, end: int>>"
    )
    columns = schema.fieldNames()
    rendered = map_batches(
        parts,
        partial(_render_batches, chat_format),
        schema.add("id", parts.schema["id"].dataType),
    )
    return rendered.select(col("id").alias(id_col), *columns)


def _render_batches(chat_format: ChatFormat, batches: Batches) -> Batches:
    template = chat_format.compile()
    escape = chat_format.escaper()
    for batch in batches:
        results = []
        for part in batch.select(["messages", "before", "total"]).to_pylist():
            messages = [
                {"role": escape(msg["role"]), "content": escape(msg["content"])}
                for msg in part["messages"]
            ]
            results.append(template.render(messages, part["before"], part["total"]))
        yield pa.record_batch(
            {
                "part": batch["part"],
                "n_parts": batch["n_parts"],
                "n_turns": batch["messages"].value_lengths().cast(pa.int64()),
                "text": pa.array([result.text for result in results], pa.string()),
                "loss_spans": pa.array(
                    [result.spans for result in results], _SPANS_TYPE
                ),
                "id": batch["id"],
            }
        )
