"""Pair unit transfers between holders and group the holders into connected components."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_distinct, lit, when

from tidemark.functions.valuation import is_transfer, effective_units
from tidemark.operators.components import symmetrise_edges, connected_components
from tidemark.operators.joins import lookup
from tidemark.operators.valuation import value_units
from tidemark.sources.scratch import materialize

# The only columns that link the two legs of a transfer.
TRANSFER_KEY = ("fund_id", "trade_date", "units")


def pair_transfers(trades: DataFrame) -> DataFrame:
    """Return transfers with exactly two holders, ``holder_a`` and ``holder_b``. Others cannot be paired.

    Legs are aggregated rather than self-joined, so a key shared by many holders produces no pairs.
    """
    legs = trades.filter(is_transfer() & (effective_units() > 0)).dropna(
        subset=["holder_id", "fund_id"]
    )
    parties = (
        legs.withColumn("units", effective_units())
        .groupBy(*TRANSFER_KEY)
        .agg(
            F.min("holder_id").alias("holder_a"),
            F.max("holder_id").alias("holder_b"),
            count_distinct("holder_id").alias("holders"),
        )
    )
    return parties.filter(col("holders") == 2).drop("holders")


def value_transfers(
    pairs: DataFrame, funds: DataFrame, navs: DataFrame, rates: DataFrame
) -> DataFrame:
    """Compute one USD amount per transfer, taking the maximum if current fund versions have conflicting currencies."""
    valued = value_units(pairs, funds, navs, rates)
    return valued.groupBy(*pairs.columns).agg(F.max("amount_usd").alias("amount_usd"))


def group_holders(transfers: DataFrame) -> DataFrame:
    """Return one row per holder with a transfer, with their direct partner count and connected component totals."""
    edges = transfers.groupBy("holder_a", "holder_b").agg(
        count("*").alias("transfers"), F.sum("amount_usd").alias("usd")
    )
    edges = materialize(edges, "links")

    # Attribute each edge to the smaller holder ID to avoid double counting in the group totals.
    is_smaller_node = col("node") < col("neighbour")
    holders = (
        symmetrise_edges(edges, "holder_a", "holder_b")
        .groupBy("node")
        .agg(
            count("*").alias("partner_count"),
            *[
                F.sum(when(is_smaller_node, col(name))).alias(name)
                for name in ("transfers", "usd")
            ],
        )
    )
    members = materialize(
        holders.join(connected_components(edges, "holder_a", "holder_b"), "node"),
        "members",
    )
    groups = members.groupBy("component").agg(
        F.min("node").alias("group_id"),
        count("*").alias("group_size"),
        F.sum("transfers").alias("group_transfers"),
        coalesce(F.sum("usd"), lit(0.0)).alias("group_usd"),
    )
    return lookup(members, groups, ["component"]).select(
        col("node").alias("holder_id"),
        "group_id",
        "group_size",
        "partner_count",
        "group_transfers",
        "group_usd",
    )
