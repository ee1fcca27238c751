"""Unsupervised anomaly scoring of holders' monthly behaviour, using trade size and other features."""

from __future__ import annotations

from itertools import combinations_with_replacement, product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    broadcast,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    covar_pop,
    greatest,
    lit,
    log,
    log1p,
    month,
    sqrt,
    struct,
    trunc,
    try_divide,
    when,
    year,
)

from tidemark.functions.dates import month_key
from tidemark.functions.money import finite_or_null
from tidemark.operators.joins import lookup
from tidemark.plans.monitor import Monitor
from tidemark.settings import DEFAULTS, REDEMPTION, Settings
from tidemark.sources.scratch import materialize

FEATURES = ("size", "frequency", "funds", "currencies", "redemptions")

# Lookback window: each month is compared with the holder's active months within this many preceding months.
HISTORY_MONTHS = 12

# Changes from a short history have higher variance, so peer groups are also split by history length.
_MIN_ESTABLISHED_MONTHS = 3
_PEER_GROUP_KEYS = ("qual_segment", "history")

# A minimum standard deviation stops a near-constant feature from dominating the score. Shrinking the
# correlations keeps the correlation matrix invertible for small peer groups.
_MIN_STDDEV = 0.15
_CORRELATION_WEIGHT = 0.9


def compute_monthly_changes(
    activity: DataFrame, holder_ratings: DataFrame
) -> DataFrame:
    """Compute each feature's change from its trailing average, per registered holder and active month.

    Months with no history keep their raw feature values, to be compared with other holders' first months.
    """
    log_amount = log(finite_or_null("amount_usd"))
    subtotals = activity.groupBy(
        "holder_id",
        trunc("trade_date", "month").alias("month"),
        "fund_id",
        "txn_currency",
    ).agg(
        count("*").alias("trades"),
        count_if(col("txn_type") == REDEMPTION).alias("redeemed"),
        count(log_amount).alias("sized"),
        F.sum(log_amount).alias("sizes"),
    )
    monthly_features = subtotals.groupBy("holder_id", "month").agg(
        F.sum("trades").alias("trade_count"),
        try_divide(F.sum("sizes"), F.sum("sized")).alias("size"),
        log(F.sum("trades")).alias("frequency"),
        log1p(count_distinct("fund_id")).alias("funds"),
        log1p(count_distinct("txn_currency")).alias("currencies"),
        (F.sum("redeemed") / F.sum("trades")).alias("redemptions"),
    )
    holder_window = Window.partitionBy("holder_id").orderBy(
        year("month") * 12 + month("month")
    )
    lookback = holder_window.rangeBetween(-HISTORY_MONTHS, -1)
    history_months = count("*").over(lookback)
    deltas = {
        name: col(name)
        - when(history_months > 0, avg(name).over(lookback)).otherwise(0.0)
        for name in FEATURES
    }
    changes = monthly_features.withColumns({"history_months": history_months, **deltas})
    return lookup(
        changes,
        holder_ratings.select("holder_id", "qual_segment").distinct(),
        ["holder_id"],
        "inner",
    )


def score_months(changes: DataFrame) -> DataFrame:
    """Return each month's Mahalanobis distance from its peer group as ``score``, with a z-score per feature.

    The distance is high when features change by a large amount or in an unusual combination. One scan
    computes the means and covariances of the six peer groups, and a second applies them.
    """
    months = col("history_months")
    history_band = (
        when(months == 0, "none")
        .when(months < _MIN_ESTABLISHED_MONTHS, "short")
        .otherwise("established")
    )
    changes = materialize(changes.withColumn("history", history_band), "changes")
    z_scores = {
        f"{name}_z": coalesce(
            (col(name) - col("means")[index]) / col("deviations")[index], lit(0.0)
        )
        for index, name in enumerate(FEATURES)
    }
    pairs = product(map(col, z_scores), repeat=2)
    squared_distance = sum(
        col("precision")[index] * z_i * z_j for index, (z_i, z_j) in enumerate(pairs)
    )
    abs_z_scores = [
        struct(F.abs(f"{name}_z").alias("size"), lit(name).alias("name"))
        for name in FEATURES
    ]
    standardized = changes.join(
        broadcast(_fit_peer_groups(changes)), list(_PEER_GROUP_KEYS)
    ).withColumns(z_scores)
    return standardized.select(
        "holder_id",
        month_key("month").alias("trade_month"),
        "qual_segment",
        "history_months",
        "trade_count",
        *z_scores,
        sqrt(greatest(squared_distance, lit(0.0))).alias("score"),
        greatest(*abs_z_scores)["name"].alias("leading_trait"),
    )


def _fit_peer_groups(changes: DataFrame) -> DataFrame:
    moments = changes.groupBy(*_PEER_GROUP_KEYS).agg(
        array(*map(avg, FEATURES)).alias("means"),
        array(
            *[covar_pop(a, b) for a, b in combinations_with_replacement(FEATURES, 2)]
        ).alias("covariances"),
    )
    param_fields = dict.fromkeys(
        ("means", "deviations", "precision"), pa.list_(pa.float64())
    )
    schema = pa.schema({**dict.fromkeys(_PEER_GROUP_KEYS, pa.string()), **param_fields})
    return changes.sparkSession.createDataFrame(
        pa.Table.from_pylist(
            list(map(_compute_mahalanobis_params, moments.collect())), schema
        )
    )


def _compute_mahalanobis_params(peers: Row) -> dict:
    """Return a peer group's means, standard deviations and inverse correlation matrix (flattened row-major)."""
    covariance = np.zeros((len(FEATURES), len(FEATURES)))
    covariance[np.triu_indices(len(FEATURES))] = [
        value or 0.0 for value in peers.covariances
    ]
    stddevs = np.maximum(np.sqrt(np.diag(covariance)), _MIN_STDDEV)
    upper_corr = (
        np.triu(covariance, 1) / np.outer(stddevs, stddevs) * _CORRELATION_WEIGHT
    )

    # Sizes can be null, so covariances may cover different months and the matrix may not be positive definite.
    eigenvalues, eigenvectors = np.linalg.eigh(
        np.eye(len(FEATURES)) + upper_corr + upper_corr.T
    )
    precision = (
        eigenvectors / np.maximum(eigenvalues, 1 - _CORRELATION_WEIGHT) @ eigenvectors.T
    )
    return {
        **peers.asDict(),
        "means": [mean or 0.0 for mean in peers.means],
        "deviations": stddevs,
        "precision": precision.ravel(),
    }


def behaviour_anomaly_scores(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Score every holder-month in the ledger on size, frequency, funds, currencies and redemptions."""
    monitor = Monitor.from_folder(spark, data_dir, settings)
    activity = monitor.activity(settings.monitoring_scenario, monitor.whole_period)
    return score_months(compute_monthly_changes(activity, monitor.holder_ratings()))
