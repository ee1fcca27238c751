"""Skew-tolerant joins from fact tables to lookup tables."""

from __future__ import annotations

from collections.abc import Collection, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    explode,
    floor,
    lit,
    pmod,
    sequence,
    struct,
    unix_date,
    when,
    xxhash64,
)

# A key is hot if it has at least this fraction of the rows, so there are at most 100. They are detected by sampling.
HOT_KEY_FRACTION = 0.01
_SAMPLE_FRACTION = 0.02


def lookup(
    facts: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    condition: Column | None = None,
) -> DataFrame:
    """Equi-join in a form that adaptive query execution (AQE) can always broadcast or optimize for skew.

    Holders and funds grow with the ledger, so no join hint is used. Spark broadcasts ``table`` if it is below
    the session's broadcast threshold. Otherwise it shuffles both sides and splits partitions skewed by hot
    or null keys into multiple tasks according to their size.

    Skew handling only applies if both sides come directly from a shuffle and no downstream step relies on the
    join's partitioning. Those conditions fail when the table was already grouped by the join keys, or the next
    step groups by them. Also joining on a hash of the keys gives the join its own distinct partitioning.

    Null keys never match. ``condition`` is an additional join predicate.
    """
    right_keys = [f"_table_{key}" for key in keys]
    predicates = [
        col(key) == col(right_key) for key, right_key in zip(keys, right_keys)
    ]
    predicates.append(xxhash64(*keys) == xxhash64(*right_keys))
    if condition is not None:
        predicates.append(condition)
    return facts.join(
        table.withColumnsRenamed(dict(zip(keys, right_keys))), predicates, how
    ).drop(*right_keys)


def find_unmatched_keys(df: DataFrame, reference: DataFrame, key: str) -> DataFrame:
    """Return the distinct non-null values of ``key`` that are in ``df`` but not in ``reference``."""
    return (
        df.select(key)
        .dropna()
        .distinct()
        .join(reference.select(key).distinct(), key, "anti")
    )


def find_hot_keys(df: DataFrame, columns: Sequence[str]) -> dict[str, list]:
    """Return each column's hot keys, sampled in one scan of only those columns. The columns must share a type."""
    sampled = (
        df.select(*columns)
        .sample(_SAMPLE_FRACTION, seed=0)
        .unpivot([], list(columns), "column", "value")
    )
    counts = (
        sampled.select(struct("column", "value").alias("key"))
        .rollup("key")
        .agg(count("*").alias("size"))
    )

    # Collect the grand total, which sorts first, plus the maximum possible number of hot keys.
    top_counts = counts.orderBy(desc("size")).take(
        1 + int(len(columns) / HOT_KEY_FRACTION)
    )
    hot_keys = [
        key
        for key, size in top_counts
        if key and size >= HOT_KEY_FRACTION * top_counts[0].size / len(columns)
    ]
    return {
        name: sorted({value for column, value in hot_keys if column == name} - {None})
        for name in columns
    }


def salted_lookup_join(
    facts: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    hot_keys: Collection,
    salt_columns: Sequence[str],
) -> DataFrame:
    """Run a left ``lookup``, salting facts whose first key is in ``hot_keys`` or null to spread them across partitions.

    The salt is a hash of ``salt_columns``, so task retries are deterministic. Lookup rows for hot keys are
    replicated for every salt value. The choice of hot keys does not affect the result.
    """
    num_salts = int(facts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    is_hot = col(keys[0]).isin(list(hot_keys))
    salt = when(
        is_hot | col(keys[0]).isNull(), pmod(F.hash(*salt_columns), lit(num_salts))
    ).otherwise(0)
    exploded_salts = explode(sequence(lit(0), when(is_hot, num_salts - 1).otherwise(0)))
    joined = lookup(
        facts.withColumn("_salt", salt),
        table.withColumn("_salt", exploded_salts),
        [*keys, "_salt"],
    )
    return joined.drop("_salt")


def point_in_time_lookup(
    facts: DataFrame,
    intervals: DataFrame,
    keys: Sequence[str],
    date_column: str,
    bucket_days: int,
) -> DataFrame:
    """Left-join each fact to the interval for its key that contains ``date_column``, using a bucketed range join.

    ``intervals`` run from ``first_day`` to ``last_day`` and must not overlap within a key. Each is exploded into
    the ``bucket_days``-day buckets it overlaps, and the bucket is added to the join key. A fact is therefore
    compared with at most ``bucket_days`` intervals, and a hot key is spread across its buckets.
    """

    def date_bucket(column: str) -> Column:
        return floor(unix_date(column) / bucket_days)

    bucketed = intervals.withColumn(
        "_bucket", explode(sequence(date_bucket("first_day"), date_bucket("last_day")))
    )
    in_interval = col(date_column).between(col("first_day"), col("last_day"))
    joined = lookup(
        facts.withColumn("_bucket", date_bucket(date_column)),
        bucketed,
        [*keys, "_bucket"],
        condition=in_interval,
    )
    return joined.drop("_bucket", "first_day", "last_day")
