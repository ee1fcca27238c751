"""Document keys for data with null or duplicate ids."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import col, isnull, struct, xxhash64


def document_key(id_col: str, text_col: str) -> Column:
    """Build a null-safe join key that sorts documents by id (nulls last), then by text hash."""
    return struct(
        isnull(id_col).alias("missing"),
        col(id_col).alias("id"),
        xxhash64(text_col).alias("tie"),
    )
