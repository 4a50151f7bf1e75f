"""Graph analysis of the fan network formed by transferred and lent tickets."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from turnout.operators import graph
from turnout.scaling.joins import balanced_join
from turnout.sources.scratch import materialize

RANK_ITERATIONS = 20
RANK_DAMPING = 0.85


def find_sharing_circles(transfers: DataFrame, holders: DataFrame) -> DataFrame:
    """Assign each fan in the transfer graph to a sharing circle (connected component).

    Each row has the circle's id (its minimum fan id), size and number of season ticket holders.
    """
    members = materialize(
        graph.connected_components(
            graph.symmetrize_edges(_build_recipient_to_sender_edges(transfers))
        )
        .withColumnRenamed("node", "fan_id")
        .join(holders.withColumn("is_holder", F.lit(True)), "fan_id", "left")
    )
    circle_stats = members.groupBy("component").agg(
        F.min("fan_id").alias("circle_id"),
        F.count("*").alias("circle_size"),
        F.count("is_holder").alias("circle_holders"),
    )
    members_with_stats = balanced_join(members, circle_stats, ["component"], "inner")
    return members_with_stats.drop("component", "is_holder")


def rank_ticket_sources(
    transfers: DataFrame,
    iterations: int = RANK_ITERATIONS,
    damping: float = RANK_DAMPING,
) -> DataFrame:
    """Run PageRank on recipient-to-sender edges and add each fan's number of ``recipients``."""
    edges = _build_recipient_to_sender_edges(transfers).distinct()
    recipient_counts = edges.groupBy("neighbour").count().toDF("node", "recipients")
    return (
        graph.page_rank(edges, iterations, damping)
        .join(recipient_counts, "node", "left")
        .fillna(0, ["recipients"])
        .withColumnRenamed("node", "fan_id")
    )


def find_referral_paths(transfers: DataFrame, holder_fixtures: DataFrame) -> DataFrame:
    """Find the nearest active holder for each lapsed holder, or null if none is reachable.

    ``holder_fixtures`` contains each holder's ``resolved_fixtures`` count for the lapse window.
    """
    holders = materialize(holder_fixtures.withColumnRenamed("fan_id", "node"))
    is_lapsed = F.col("resolved_fixtures") == 0
    active, lapsed = (
        holders.filter(condition).select("node")
        for condition in (~is_lapsed, is_lapsed)
    )
    nearest_active = graph.find_nearest_sources(
        graph.symmetrize_edges(_build_recipient_to_sender_edges(transfers)),
        active,
        lapsed,
    )
    return nearest_active.toDF("fan_id", "hops", "nearest_active_fan_id")


def _build_recipient_to_sender_edges(transfers: DataFrame) -> DataFrame:
    non_self_transfers = transfers.filter(F.col("from_fan_id") != F.col("to_fan_id"))
    return non_self_transfers.select(
        F.col("to_fan_id").alias("node"), F.col("from_fan_id").alias("neighbour")
    )
