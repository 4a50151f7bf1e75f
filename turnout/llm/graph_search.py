"""Batched greedy beam search over a nearest-neighbour graph.

Each query keeps a beam of its highest-scoring nodes so far. Each iteration joins the beam's new
nodes with their neighbourhoods and keeps the top results. A query converges when an iteration adds
no new node to its shortlist (the top of its beam), which is then reranked on the original vectors.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from turnout.llm.neighbour_graph import (
    EDGE_SCHEMA,
    NO_SCORE_THRESHOLD,
    Members,
    NeighbourGraph,
    top_k_edges,
    pairwise_cosine_similarity,
    decode,
    random_group,
    filter_valid_vectors,
    quantize_embeddings,
)
from turnout.llm.workers import Batches, map_batches, limit_arrow_batch_size
from turnout.scaling.hot_keys import find_hot_keys
from turnout.scaling.joins import balanced_join
from turnout.sources.scratch import (
    shuffle_cleanup_scope,
    materialize,
    replace_materialized,
)

BEAM_WIDTH = 256


def search_graph(
    graph: NeighbourGraph, queries_df: DataFrame, k: int, beam_width: int = BEAM_WIDTH
) -> DataFrame:
    """Return each query's ``k`` approximate nearest neighbours: ``query_id, rank, vec_id, score``.

    ``queries_df`` has columns ``vec_id, embedding``, and a query never matches its own id.
    ``score`` is the double-precision cosine similarity of the original vectors; ties go to the
    smaller ``vec_id``. A wider beam improves recall at a higher cost.

    Rows with a null id, or a null, empty, zero or non-finite vector, are excluded from both sides,
    and the result is empty if either side is. Shorter vectors are zero-padded. Duplicate ids count
    once, with their highest score. Other columns are ignored.
    """
    valid_queries_df = materialize(
        filter_valid_vectors(queries_df).dropDuplicates(["node", "vec_id"])
    )
    quantized_df = quantize_embeddings(
        valid_queries_df.drop("vec_id").dropDuplicates(["node"]), graph.dimension
    )
    shortlist_size = max(beam_width // 4, 2 * (k + 1))
    beams_df = _beam_search(
        graph,
        materialize(quantized_df),
        max(beam_width, shortlist_size),
        shortlist_size,
    )

    # Among rows that share a node, only the smallest ids can appear in a query's top k.
    node_window = Window.partitionBy("node").orderBy("vec_id")
    candidates_df = (
        graph.rows.withColumn("place", F.dense_rank().over(node_window))
        .filter(F.col("place") <= k + 1)
        .dropDuplicates(["node", "vec_id"])
        .select(F.col("node").alias("neighbour"), "vec_id", "embedding")
    )
    shortlist_df = beams_df.filter(F.col("rank") <= shortlist_size).select(
        "node", "neighbour"
    )
    matches_df = balanced_join(
        shortlist_df, candidates_df, ["neighbour"], "inner", row_id=["node"]
    )
    pairs_df = balanced_join(
        valid_queries_df.toDF("node", "query_id", "query"),
        matches_df,
        ["node"],
        "inner",
        row_id=["query_id"],
    )
    rank_window = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (
        pairs_df.filter(F.col("vec_id") != F.col("query_id"))
        .groupBy("query_id", "vec_id")
        .agg(F.max(cosine_similarity("query", "embedding")).alias("score"))
        .select(
            "query_id",
            F.row_number().over(rank_window).alias("rank"),
            "vec_id",
            "score",
        )
        .filter(F.col("rank") <= k)
    )


def cosine_similarity(left: Column | str, right: Column | str) -> Column:
    """Return the double-precision cosine similarity of two arrays, zero-padding the shorter."""

    def dot(a: Column | str, b: Column | str) -> Column:
        products = F.zip_with(a, b, lambda x, y: x.cast("double") * y.cast("double"))
        return F.aggregate(
            products, F.lit(0.0), lambda acc, x: acc + F.coalesce(x, F.lit(0.0))
        )

    return F.try_divide(
        dot(left, right), F.sqrt(dot(left, left)) * F.sqrt(dot(right, right))
    )


def _beam_search(
    graph: NeighbourGraph, queries_df: DataFrame, beam_width: int, shortlist_size: int
) -> DataFrame:
    """Return edges from each query ``node`` to the top ``beam_width`` nodes it reached.

    A query starts at a random entry point and, if its vector is in the graph, also at that node.
    """
    grouped_df = queries_df.select(
        "node", random_group("node", graph.n_groups).alias("group")
    )
    seeds_df = grouped_df.join(
        graph.entrances.toDF("group", "entrance"), "group", "left"
    ).select(
        "node",
        F.explode(F.array_distinct(F.array("node", "entrance"))).alias("neighbour"),
    )
    query_window = Window.partitionBy("node")
    rank = F.col("rank")
    progress_columns = {
        "floor": F.max(
            F.when(rank == beam_width, F.col("score")).otherwise(NO_SCORE_THRESHOLD)
        ).over(query_window),
        "is_moving": F.some(F.col("is_new") & (rank <= shortlist_size)).over(
            query_window
        ),
    }
    with shuffle_cleanup_scope(queries_df.sparkSession), limit_arrow_batch_size(
        queries_df.sparkSession
    ):
        initial_edges_df = _expand_frontier(
            graph,
            queries_df,
            seeds_df.withColumn("floor", F.lit(NO_SCORE_THRESHOLD)),
            seeds_df,
        )
        beams_df = materialize(top_k_edges(initial_edges_df, beam_width))
        while not beams_df.filter(F.col("is_new") & (rank <= shortlist_size)).isEmpty():
            frontier_df = beams_df.withColumns(progress_columns).filter(
                F.col("is_new") & F.col("is_moving")
            )
            edges_df = _expand_frontier(
                graph, queries_df, frontier_df, beams_df.filter("is_new")
            )
            beams_df = replace_materialized(
                beams_df, top_k_edges(edges_df, beam_width, beams_df)
            )
    return beams_df


def _expand_frontier(
    graph: NeighbourGraph,
    queries_df: DataFrame,
    frontier_df: DataFrame,
    approx_frontier_df: DataFrame,
) -> DataFrame:
    """Return scored edges from each query to the neighbourhoods of its frontier nodes.

    ``approx_frontier_df`` is a cheaper approximation of the frontier, used to detect hot keys.
    """

    def score_batches(batches: Batches) -> Batches:
        for batch, members in Members.in_slices(batches):
            scores = pairwise_cosine_similarity(
                decode(batch["code"])[:, None, :], members.vectors()
            )[:, 0, :]
            above_threshold = members.present & (
                scores > batch["floor"].to_numpy()[:, None]
            )
            query_nodes = np.repeat(
                batch["node"].to_numpy(), above_threshold.sum(axis=1)
            )
            edges = [
                query_nodes,
                members.nodes[above_threshold],
                scores[above_threshold],
            ]
            yield pa.record_batch(edges, schema=EDGE_SCHEMA)

    expanded_df = balanced_join(
        frontier_df.select("node", "neighbour", "floor").join(queries_df, "node"),
        graph.neighbourhoods.withColumnRenamed("node", "neighbour"),
        ["neighbour"],
        "inner",
        hot=find_hot_keys(approx_frontier_df, ["neighbour"]),
        row_id=["node"],
    )
    return map_batches(expanded_df, score_batches, EDGE_SCHEMA)
