"""Tune nearest-neighbour search to a target recall, measured against brute-force search.

At a fixed beam width, recall drops as the table grows. The width is therefore tuned on a bounded
sample of the queries, which are compared with every indexed row. A sample can overestimate recall,
so unless it includes every query it must exceed the target by more than its sampling error.
"""

import math
from statistics import NormalDist
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from turnout.llm.graph_search import BEAM_WIDTH, search_graph
from turnout.llm.neighbour_graph import (
    NeighbourGraph,
    pad_and_scale,
    filter_valid_vectors,
)
from turnout.llm.workers import Batches, map_batches, split_batch
from turnout.sources.scratch import release_materialized, materialize

MIN_RECALL = 0.9
MAX_BEAM_WIDTH = 1 << 14
MAX_AUDITED_QUERIES = 1000
# One-sided confidence level per beam width. The combined error rate over the seven default widths
# stays under 1%.
CONFIDENCE = 0.999

# Scores this close to the k-th true score count as ties, to allow for floating-point rounding.
_TOLERANCE = 1e-12
_MAX_SCORES_PER_BATCH = 1 << 20
_SCORE_SCHEMA = pa.schema(
    {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.float64()}
)


class LowRecallError(RuntimeError):
    """The target recall was not confirmed at the maximum beam width; increase the graph degree."""


class RecallAudit(NamedTuple):
    """Recall on the sampled queries, and a lower bound on the recall over all queries."""

    recall: float
    lower_bound: float


class AuditedSearch(NamedTuple):
    """Materialized ``search_graph`` results, with their measured recall and the beam width used."""

    found: DataFrame
    recall: float
    beam_width: int


def search_with_target_recall(
    graph: NeighbourGraph,
    queries: DataFrame,
    k: int,
    min_recall: float = MIN_RECALL,
    beam_width: int = BEAM_WIDTH,
    max_beam_width: int = MAX_BEAM_WIDTH,
) -> AuditedSearch:
    """Run ``search_graph`` for all queries, doubling the beam width until ``min_recall`` is met.

    A width is accepted once the lower bound from ``audit_recall`` reaches ``min_recall``. A recall
    of 1 can therefore be confirmed only for up to ``MAX_AUDITED_QUERIES`` queries.

    The audit only selects the width. All results come from ``search_graph``, which also defines how
    edge-case rows are handled. Raises ``LowRecallError`` if ``max_beam_width`` misses the target.
    """
    while True:
        results = materialize(search_graph(graph, queries, k, beam_width))
        recall, lower_bound = audit_recall(graph, queries, results, k)
        if lower_bound >= min_recall:
            return AuditedSearch(results, recall, beam_width)
        release_materialized(results)
        if beam_width >= max_beam_width:
            raise LowRecallError(
                f"Recall {recall:.3f} (at least {lower_bound:.3f}) with a beam of {beam_width}"
            )
        beam_width = min(2 * beam_width, max_beam_width)


def measure_recall(
    graph: NeighbourGraph,
    queries: DataFrame,
    results: DataFrame,
    k: int,
    max_queries: int = MAX_AUDITED_QUERIES,
) -> float:
    """Return the recall measured by ``audit_recall``, without the lower bound."""
    return audit_recall(graph, queries, results, k, max_queries).recall


def audit_recall(
    graph: NeighbourGraph,
    queries: DataFrame,
    results: DataFrame,
    k: int,
    max_queries: int = MAX_AUDITED_QUERIES,
) -> RecallAudit:
    """Measure the recall@k of ``search_graph`` results against the exact nearest neighbours.

    Up to ``max_queries`` queries, sampled by hash, are compared with every indexed row in one pass.
    A row that ties with a true neighbour counts as a hit, and rows with the same id count once, as
    they do in the search. If there are no true neighbours, recall is 1.

    If the sample includes every query, the lower bound equals the recall. Otherwise it is a
    one-sided bound at the ``CONFIDENCE`` level.
    """
    distinct_queries = filter_valid_vectors(queries).dropDuplicates(["node", "vec_id"])
    sample = (
        distinct_queries.orderBy(F.xxhash64("vec_id")).limit(max_queries + 1).toArrow()
    )
    sample, is_exhaustive = sample.slice(0, max_queries), len(sample) <= max_queries
    if not len(sample):
        return RecallAudit(1.0, 1.0)
    sample_vectors = _unit_vectors(
        sample["embedding"].combine_chunks(), graph.dimension
    )
    queries_bc = queries.sparkSession.sparkContext.broadcast(
        (sample["vec_id"].to_numpy(), sample_vectors)
    )

    def compute_partition_top_k(batches: Batches) -> Batches:
        query_ids, query_vectors = queries_bc.value
        top_ids = np.empty((len(query_vectors), 0), np.int64)
        top_scores = np.empty((len(query_vectors), 0))
        for batch in batches:
            for chunk in split_batch(
                batch, np.full(len(batch), len(query_vectors)), _MAX_SCORES_PER_BATCH
            ):
                scores = (
                    query_vectors
                    @ _unit_vectors(chunk["embedding"], query_vectors.shape[1]).T
                )
                ids = np.broadcast_to(chunk["vec_id"].to_numpy(), scores.shape)
                scores[query_ids[:, None] == ids] = -np.inf
                top_ids, top_scores = _top_k(
                    np.hstack([top_ids, ids]), np.hstack([top_scores, scores]), k
                )
        columns = [
            np.repeat(query_ids, top_scores.shape[1]),
            top_ids.ravel(),
            top_scores.ravel(),
        ]
        yield pa.record_batch(columns, schema=_SCORE_SCHEMA).filter(
            np.isfinite(top_scores.ravel())
        )

    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score")))
    n_hits, n_expected, n_queries = (
        map_batches(graph.rows, compute_partition_top_k, _SCORE_SCHEMA)
        .repartition("query_id")
        .groupBy("query_id", "vec_id")
        .agg(F.max("score").alias("score"))
        .withColumn("place", rank)
        .filter(F.col("place") <= k)
        .groupBy("query_id")
        .agg(F.min("score").alias("last_true"), F.count("*").alias("wanted"))
        .join(results, "query_id", "left")
        .groupBy("query_id", "wanted")
        .agg(
            F.count_if(F.col("score") >= F.col("last_true") - _TOLERANCE).alias("hits")
        )
        .agg(F.sum(F.least("hits", "wanted")), F.sum("wanted"), F.count("*"))
        .first()
    )
    if not n_expected:
        return RecallAudit(1.0, 1.0)
    recall = n_hits / n_expected
    return RecallAudit(
        recall, recall if is_exhaustive else _wilson_lower_bound(recall, n_queries)
    )


def _wilson_lower_bound(recall: float, n_queries: int) -> float:
    """Return the Wilson score lower bound for a recall measured on ``n_queries`` queries.

    Each query counts as one trial rather than one per neighbour, because misses are correlated: a
    search that ends in the wrong part of the graph misses all of the query's neighbours.
    """
    weight = NormalDist().inv_cdf(CONFIDENCE) ** 2 / n_queries
    margin = math.sqrt(weight * recall * (1 - recall) + weight**2 / 4)
    return (recall + weight / 2 - margin) / (1 + weight)


def _top_k(
    ids: np.ndarray, scores: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the top ``k`` distinct ids and their scores per row, padding scores with ``-inf``."""
    top_ids, top_scores = [], []
    for _ in range(k):
        indices = scores.argmax(axis=1, keepdims=True)
        top_ids.append(np.take_along_axis(ids, indices, axis=1))
        top_scores.append(np.take_along_axis(scores, indices, axis=1))
        scores = np.where(ids == top_ids[-1], -np.inf, scores)
    return np.hstack(top_ids), np.hstack(top_scores)


def _unit_vectors(embeddings: pa.Array, dimension: int) -> np.ndarray:
    scaled = pad_and_scale(embeddings, dimension)
    return scaled[:, :dimension] / np.linalg.norm(scaled, axis=1, keepdims=True)
