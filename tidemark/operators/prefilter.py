"""Bloom filter pre-filtering: drop rows that cannot match a join before they are shuffled."""

from __future__ import annotations

import math
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    coalesce,
    col,
    collect_list,
    get,
    lit,
    pmod,
    shiftright,
    sort_array,
    struct,
    xxhash64,
)

from tidemark.operators.frames import union_all
from tidemark.operators.joins import lookup
from tidemark.operators.sizing import estimate_source_bytes
from tidemark.session import broadcast_limit

_BITS_PER_KEY = 14
_MAX_WORDS = 1 << 22

# Using a few large pages limits each lookup to one cache miss, on the word itself.
_PAGE_BITS = 14


def sparse_lookup(facts: DataFrame, **tables: DataFrame) -> DataFrame:
    """Left join ``facts`` to materialized tables with a low match rate, using each table's keyword as its join key.

    If a table is too large to broadcast, only the facts that pass its Bloom filter are shuffled. The rest bypass
    the join in a second scan. The result is correct regardless of the match rate.
    """
    added_cols = [
        name for key, table in tables.items() for name in table.columns if name != key
    ]
    large_tables = {
        key: table for key, table in tables.items() if not _is_broadcastable(table)
    }
    rows, might_match = facts, lit(False)
    for key, table in tables.items():
        if key in large_tables:
            rows = _join_bloom_filter(
                rows, table.select(key).distinct(), [key], table.count(), "left"
            )
            rows = rows.withColumnRenamed("_page", f"_page_{key}")
            might_match |= col(f"_page_{key}").isNotNull()
        else:
            rows = lookup(rows, table, [key])
    if large_tables:
        joined = reduce(
            lambda acc, key: lookup(acc, large_tables[key], [key]),
            large_tables,
            rows.filter(might_match),
        )
        rows = union_all([joined, rows.filter(~might_match)])
    return rows.select(*facts.columns, *added_cols)


def filter_by_keys(
    rows: DataFrame, wanted: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Semi join ``rows`` to the materialized table ``wanted`` on ``keys``, shuffling few non-matching rows."""
    return lookup(
        rows if _is_broadcastable(wanted) else likely_in(rows, wanted, keys),
        wanted,
        keys,
        "semi",
    )


def likely_in(rows: DataFrame, wanted: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return all rows whose keys occur in the materialized table ``wanted``, plus a few false positives."""
    return bloom_prefilter(rows, wanted.select(*keys).distinct(), keys, wanted.count())


def bloom_prefilter(
    rows: DataFrame, keys_df: DataFrame, partition_cols: Sequence[str], n_keys: int
) -> DataFrame:
    """Filter ``rows`` with a Bloom filter built on all columns of ``keys_df``, which has about ``n_keys`` rows.

    The broadcast bitmap is at most 32 MB, and each key sets four bits of one word. The false positive rate rises
    beyond 19 million keys, but there are no false negatives. If ``keys_df`` was just grouped by ``partition_cols``,
    a subset of its columns, the words align with its partitions, so each word is built by a single task.
    """
    return _join_bloom_filter(rows, keys_df, partition_cols, n_keys, "left_semi")


def _is_broadcastable(table: DataFrame) -> bool:
    return estimate_source_bytes(table) <= broadcast_limit(table.sparkSession)


def _join_bloom_filter(
    rows: DataFrame,
    keys_df: DataFrame,
    partition_cols: Sequence[str],
    n_keys: int,
    how: str,
) -> DataFrame:
    """Build a Bloom filter from ``keys_df`` and join each row to its bitmap ``_page`` if all its bits are set."""
    spark = rows.sparkSession
    n_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    n_words = n_partitions * max(
        min(math.ceil(n_keys * _BITS_PER_KEY / 64), _MAX_WORDS) // n_partitions, 1
    )

    # Make the join key non-nullable, or Spark would evaluate it again for an inferred null filter.
    word_index = coalesce(pmod(F.hash(*partition_cols), lit(n_words)), lit(0))
    hash_cols = {"_word": word_index, "_hash": xxhash64(*keys_df.columns)}
    bit_masks = [
        _bit_mask(shiftright("_hash", shift).bitwiseAND(63)) for shift in (0, 6, 12, 18)
    ]
    mask = reduce(lambda acc, x: acc.bitwiseOR(x), bit_masks)
    page_index = shiftright("_word", _PAGE_BITS)

    zero_words = spark.range(n_words).select(col("id").cast("int"), lit(0))
    words = (
        keys_df.withColumns(hash_cols)
        .select("_word", mask.alias("bits"))
        .union(zero_words)
    )
    words = words.groupBy("_word").agg(bit_or("bits").alias("bits"))
    sorted_words = sort_array(collect_list(struct("_word", "bits")))["bits"].alias(
        "_words"
    )
    bitmap = (
        words.withColumn("_page", page_index)
        .repartition("_page")
        .groupBy("_page")
        .agg(sorted_words)
    )
    word = get("_words", col("_word").bitwiseAND((1 << _PAGE_BITS) - 1))
    might_match = (page_index == col("_page")) & (word.bitwiseAND(mask) == mask)
    return (
        rows.withColumns(hash_cols)
        .join(broadcast(bitmap), might_match, how)
        .drop(*hash_cols, "_words")
    )


def _bit_mask(bit_index: Column) -> Column:
    return call_function("shiftleft", lit(1).cast("bigint"), bit_index.cast("int"))
