"""Create a pseudonymised copy of the register for tuning the monitor outside production with the same results."""

from __future__ import annotations

from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, concat, count, isnull, lit, sha2, when

from tidemark.functions.eligibility import EXCLUDED_REMARK_WORDS, SIDE_POCKET_MARKER
from tidemark.functions.text import contains_any
from tidemark.operators.joins import find_unmatched_keys
from tidemark.operators.prefilter import sparse_lookup
from tidemark.session import iter_concurrent_results, run_concurrently
from tidemark.sources.folders import Folder
from tidemark.sources.register import Register
from tidemark.sources.schemas import TABLES
from tidemark.sources.scratch import materialize, scratch_folder

ID_COLUMNS = ("holder_id", "txn_id")

# For demos only. Anyone can reverse pseudonyms generated with a known secret.
EXAMPLE_SECRET = "example"


def pseudonymise(table: DataFrame, secret: Column) -> DataFrame:
    """Replace identifiers with keyed SHA-256 digests, and remarks with the first matching exclusion keyword or null."""
    masked_columns = {
        name: sha2(concat(secret, lit(f"|{name}|"), name), 256) for name in ID_COLUMNS
    }
    keywords = (*EXCLUDED_REMARK_WORDS, SIDE_POCKET_MARKER)
    masked_columns["remarks"] = coalesce(
        *[when(contains_any(col("remarks"), [word]), word) for word in keywords]
    )
    return table.withColumns(
        {name: value for name, value in masked_columns.items() if name in table.columns}
    )


def copy_with_pseudonyms(input_dir: str, output: Folder, secret: str) -> Register:
    """Write a row-for-row pseudonymised copy of every register table to an empty folder and return the copy.

    Unmasked columns are copied unchanged, including those outside the monitor's schema. The secret is passed as a
    single-row DataFrame because a literal would leak into the query plans, which Spark logs.
    """
    if not secret:
        raise ValueError("the secret must not be empty")
    if output.names():
        raise FileExistsError(f"{output} is not empty")
    spark = output.spark
    Register.from_folder(spark, input_dir).check(list(TABLES))
    secret_df = spark.createDataFrame(pa.table({"secret": [secret]}))

    def copy_table(name: str) -> None:
        table = spark.read.parquet(f"{input_dir}/{name}.parquet")

        # Zstandard halves the size of hex digests, which Snappy cannot compress.
        pseudonymise(table, secret_df.scalar()).write.parquet(
            f"{output}/{name}.parquet", compression="zstd"
        )

    list(iter_concurrent_results(spark, [partial(copy_table, name) for name in TABLES]))
    return Register.from_folder(spark, output.path)


def pseudonymised_register(
    spark: SparkSession, data_dir: str, secret: str = EXAMPLE_SECRET
) -> DataFrame:
    """Return the pseudonymised ledger with ``registered`` and ``correction_count`` to show that join keys still match."""
    masked_register = copy_with_pseudonyms(
        data_dir, scratch_folder(spark, "pseudonyms"), secret
    )
    ledger = masked_register["ledger"]
    correction_counts = (
        masked_register["corrections"]
        .groupBy("txn_id")
        .agg(count("*").alias("correction_count"))
    )

    # Nearly all holders are registered, so join the wide ledger rows against the much smaller unregistered set.
    unregistered = find_unmatched_keys(
        ledger, masked_register["holders"], "holder_id"
    ).withColumn("unknown", lit(True))
    unregistered, correction_counts = run_concurrently(
        spark,
        partial(materialize, unregistered, "unknown"),
        partial(materialize, correction_counts, "corrections"),
    )
    return sparse_lookup(
        ledger, holder_id=unregistered, txn_id=correction_counts
    ).select(
        *ledger.columns,
        (col("holder_id").isNotNull() & isnull("unknown")).alias("registered"),
        coalesce("correction_count", lit(0)).alias("correction_count"),
    )
