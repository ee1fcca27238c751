"""Builders for small test corpora. All texts are synthetic."""

from __future__ import annotations

import random
import re
import string
from collections import Counter
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.comparing import assert_same_rows

Document = tuple[int | None, str | None]

DOCUMENTS_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    }
)
LABELS_SCHEMA = pa.schema({"doc_id": pa.int64(), "quality": pa.int32()})
ITEMS_SCHEMA = pa.schema({"item_id": pa.int64(), "text": pa.string()})

# Names that collide with the operators' internal columns, plus one that needs quoting.
CONFLICTING_COLUMNS = "id row key size count counts kept score ids tag line label part offset leaf block rank copies a.b".split()

_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def split_words(text: str | None, lower: bool = False) -> list[str]:
    return re.findall(
        r"[^\x20\x09-\x0D]+", (text or "").translate(_LOWER) if lower else text or ""
    )


def generate_text(rng: random.Random, n_words: int, vocabulary: int = 2000) -> str:
    """Generate text with highly skewed word frequencies and about 12 words per line."""
    word_ids = (int(vocabulary ** rng.random()) for _ in range(n_words))
    words = (
        "".join("tenasirolu"[int(digit)] for digit in str(word_id)) + "e"
        for word_id in word_ids
    )
    return "".join(
        word + ("\n" if rng.random() < 0.08 else " ") for word in words
    ).rstrip()


def make_edge_case_documents(first_id: int = 9000) -> list[Document]:
    """Build documents with nulls, blanks, unusual characters, duplicate rows and ids, and one very long text.

    The long text exceeds every slice and batch size.
    """
    texts = [
        None,
        "",
        " \t\n\x0b\x0c\r",
        "one",
        "  Two\tWORDS \n",
        "two words",
        "Ärger ärger İ ſ no break\x1c\x85 é ́ 😀😀 \x00 日本語",
        "\n\nsame line\n \nsame line\r\nsame line\n \n",
        "a a a a a a a a",
        generate_text(random.Random(5), 250_000),
    ]
    rows = list(enumerate(texts, first_id))
    return [
        *rows,
        rows[5],
        (rows[3][0], "another text under a used id"),
        (None, "two words"),
        (None, None),
        (-7, "one"),
    ]


def documents(
    spark: SparkSession, rows: Iterable[Sequence], partitions: int = 3
) -> DataFrame:
    """Create a DataFrame from (doc_id, text) or (doc_id, text, source) rows, adding all ``CONFLICTING_COLUMNS``."""
    docs = spark.createDataFrame(_build_document_table(rows)).repartition(partitions)
    return docs.withColumns({name: lit(name) for name in CONFLICTING_COLUMNS})


def create_labels_df(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    return spark.createDataFrame(_table(LABELS_SCHEMA, rows))


def items(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    return spark.createDataFrame(_table(ITEMS_SCHEMA, rows)).withColumns(
        {name: lit(name) for name in CONFLICTING_COLUMNS}
    )


def write_corpus(
    folder: Path,
    rows: Iterable[Sequence],
    label_rows: Iterable[Sequence] = (),
    benchmark_rows: Iterable[Sequence] = (),
) -> str:
    pq.write_table(_table(ITEMS_SCHEMA, benchmark_rows), folder / "benchmark.parquet")
    pq.write_table(_build_document_table(rows), folder / "documents.parquet")
    pq.write_table(_table(LABELS_SCHEMA, label_rows), folder / "labels.parquet")
    return str(folder)


def generate_labelled_texts(n_docs: int, seed: int = 0) -> list[tuple[int, str, int]]:
    """Generate (doc_id, text, label) rows, corrupting about 25% of the texts with symbols, uppercase or digits."""
    rng = random.Random(seed)
    corruptions = [
        lambda word: word + "#$",
        str.upper,
        lambda word: str(rng.randrange(10**4)) + word[0],
    ]
    rows = []
    for doc_id in range(n_docs):
        text = generate_text(rng, rng.randrange(60, 200))
        is_clean = rng.random() < 0.75
        corrupt = rng.choice(corruptions)
        rows.append(
            (
                doc_id,
                (
                    text
                    if is_clean
                    else re.sub(r"\w+", lambda match: corrupt(match[0]), text)
                ),
                int(is_clean),
            )
        )
    return rows


def to_multiset(rows: DataFrame | Iterable[Sequence]) -> Counter:
    return Counter(map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows))


def assert_matches_sql(result: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that ``result`` matches the SQL output in types and rows, comparing only the columns the SQL returns."""
    with duckdb.connect() as connection:
        for name in ("documents", "benchmark"):
            connection.execute(
                f"CREATE VIEW {name} AS SELECT * FROM '{data_dir}/{name}.parquet'"
            )
        expected = connection.sql(sql).to_arrow_table()
    actual = result.select(*expected.column_names).toArrow()
    assert actual.schema.types == expected.schema.types
    assert_same_rows(actual, expected)


def _build_document_table(rows: Iterable[Sequence]) -> pa.Table:
    records = [
        {
            "doc_id": doc_id,
            "text": text,
            "source": rest[0] if rest else None,
            "n_chars": text and len(text) or None,
        }
        for doc_id, text, *rest in rows
    ]
    return pa.Table.from_pylist(records, DOCUMENTS_SCHEMA)


def _table(schema: pa.Schema, rows: Iterable[Sequence]) -> pa.Table:
    return pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
