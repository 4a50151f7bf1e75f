"""Build an approximate cosine k-NN graph with NN-descent (Dong, Charikar and Li, 2011).

A neighbour of a neighbour is likely to be a neighbour. Starting from random groups, each iteration
joins every node's neighbours with their vectors, compares them pairwise, and keeps each node's top
k edges. Vectors are quantized to 16 bits and shuffled once per edge rather than once per pair.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from turnout.frames import explode_records
from turnout.llm.workers import (
    Batches,
    to_binary_array,
    flatten_bytes,
    map_batches,
    split_batch,
    limit_arrow_batch_size,
)
from turnout.scaling.hot_keys import find_hot_keys
from turnout.scaling.joins import balanced_join
from turnout.sources.scratch import (
    release_materialized,
    shuffle_cleanup_scope,
    materialize,
    replace_materialized,
)

EDGE_SCHEMA = pa.schema(
    {"node": pa.int64(), "neighbour": pa.int64(), "score": pa.float64()}
)
NO_SCORE_THRESHOLD = -2.0

_QUANTIZED_DTYPE = np.dtype("<i2")
_MAX_MEMBERS_PER_BATCH = 1 << 13


@dataclass(frozen=True)
class NNDescentSettings:
    """Parameters for NN-descent graph construction.

    Each node keeps ``degree`` neighbours, and its neighbourhood also includes its ``degree``
    nearest reverse neighbours. Within a neighbourhood, up to ``offers`` candidate edges are
    generated per member. Iteration stops when the fraction of new edges is at most ``min_change``,
    or after ``max_iterations``.
    """

    degree: int = 32
    offers: int = 2
    min_change: float = 0.25
    max_iterations: int = 20


class NeighbourGraph(NamedTuple):
    """A materialized k-NN graph index. Rows with identical vectors share one node.

    ``rows`` has columns ``node, vec_id, embedding``. ``neighbourhoods`` has ``node, members``, with
    member vectors stored inline so that each search step is a single join. ``entrances`` has one
    entry point ``node`` for each ``group`` in ``[0, n_groups)``.
    """

    rows: DataFrame
    neighbourhoods: DataFrame
    entrances: DataFrame
    n_groups: int
    dimension: int


def build_graph(
    vectors: DataFrame, settings: NNDescentSettings = NNDescentSettings()
) -> NeighbourGraph:
    """Build a k-NN graph from the ``vec_id, embedding`` rows that pass ``filter_valid_vectors``."""
    valid_vectors = materialize(filter_valid_vectors(vectors))
    dimension = valid_vectors.agg(F.max(F.size("embedding"))).first()[0] or 1
    nodes = materialize(
        quantize_embeddings(
            valid_vectors.drop("vec_id").dropDuplicates(["node"]), dimension
        )
    )
    n_groups = max(1, nodes.count() // (2 * settings.degree))

    # Assign each node to two random groups so that the groups overlap and the graph is connected.
    assignments = [
        {"group": random_group("node", n_groups, seed) + seed * n_groups}
        for seed in (0, 1)
    ]
    initial_members = nodes.withColumns(
        {"floor": F.lit(NO_SCORE_THRESHOLD), "is_new": F.lit(True)}
    )
    groups = _collect_group_members(
        initial_members.select("*", explode_records(assignments))
    )
    with shuffle_cleanup_scope(vectors.sparkSession), limit_arrow_batch_size(
        vectors.sparkSession
    ):
        edges = materialize(
            top_k_edges(
                _generate_candidate_edges(groups, settings.degree // 2), settings.degree
            )
        )
        for _ in range(settings.max_iterations):
            candidates = _generate_candidate_edges(
                _build_neighbourhoods(nodes, edges, settings.degree), settings.offers
            )
            edges = replace_materialized(
                edges, top_k_edges(candidates, settings.degree, edges)
            )
            n_new_edges, n_edges = edges.agg(F.count_if("is_new"), F.count("*")).first()
            if n_new_edges <= settings.min_change * n_edges:
                break
        neighbourhoods = materialize(
            _build_neighbourhoods(nodes, edges, settings.degree)
        )
    release_materialized(edges)
    by_group = nodes.groupBy(random_group("node", n_groups).alias("group"))
    entry_points = by_group.agg(F.min("node").alias("node"))
    return NeighbourGraph(
        valid_vectors, neighbourhoods, entry_points, n_groups, dimension
    )


def filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    """Return ``node, vec_id, embedding`` for rows with an ID and a finite, non-zero vector."""
    embedding = F.col("embedding").cast("array<double>")
    is_finite = F.forall(embedding, lambda x: F.abs(x) < float("inf"))
    return vectors.filter(
        F.isnotnull("vec_id") & is_finite & F.exists(embedding, lambda x: x != 0)
    ).select(
        F.xxhash64(embedding).alias("node"), F.col("vec_id").cast("long"), "embedding"
    )


def quantize_embeddings(df: DataFrame, dimension: int) -> DataFrame:
    """Replace ``embedding`` with ``code``, the scaled vector packed as 16-bit integers."""
    passthrough_schema = df.drop("embedding").schema

    def encode(batches: Batches) -> Batches:
        for batch in batches:
            scaled = (
                pad_and_scale(batch["embedding"], dimension)
                * np.iinfo(_QUANTIZED_DTYPE).max
            )
            codes = np.rint(scaled[:, :dimension]).astype(_QUANTIZED_DTYPE).ravel()
            offsets = np.arange(len(batch) + 1) * dimension * _QUANTIZED_DTYPE.itemsize
            yield batch.select(passthrough_schema.names).append_column(
                "code", to_binary_array(codes, offsets)
            )

    return map_batches(
        df, encode, f"{passthrough_schema.toNullable().toDDL()}, code binary"
    )


def pad_and_scale(embeddings: pa.Array, dimension: int) -> np.ndarray:
    """Zero-pad valid vectors to at least ``dimension`` and scale each one to [-1, 1]."""
    lengths = embeddings.value_lengths().to_numpy()
    matrix = np.zeros((len(embeddings), lengths.max(initial=dimension)))
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = embeddings.flatten()
    return matrix / np.abs(matrix).max(axis=1, keepdims=True)


def top_k_edges(
    candidate_edges: DataFrame, k: int, existing_edges: DataFrame | None = None
) -> DataFrame:
    """Return each node's top ``k`` candidate or existing edges, with ``rank`` and ``is_new``.

    Spark also applies the rank limit before the shuffle, so nodes with many candidates do not
    cause skew.
    """
    edges = candidate_edges.withColumn("is_new", F.lit(True))
    if existing_edges is not None:
        edges = edges.union(existing_edges.select(*EDGE_SCHEMA.names, F.lit(False)))
    score_window = Window.partitionBy("node").orderBy(F.desc("score"), "neighbour")
    return (
        edges.withColumn("rank", F.dense_rank().over(score_window))
        .filter(F.col("rank") <= k)
        .groupBy("node", "neighbour", "score", "rank")
        .agg(F.every("is_new").alias("is_new"))
    )


def random_group(key: str, n_groups: int, seed: int = 0) -> Column:
    """Hash ``key`` and ``seed`` to a deterministic group number in ``[0, n_groups)``."""
    return F.pmod(F.xxhash64(key, F.lit(seed)), F.lit(n_groups))


class Members:
    """A batch's ``members`` column as padded arrays, with each row sorted by node.

    ``present`` is false for padding and for the duplicate entry of a node that is both a forward
    and a reverse neighbour.
    """

    def __init__(self, batch: pa.RecordBatch) -> None:
        sizes = batch["members"].value_lengths().to_numpy()
        valid_mask = np.arange(sizes.max()) < sizes[:, None]
        self._flat = batch["members"].flatten()
        # Padding repeats a row's last member, so it is masked out with the other duplicates.
        self._places = np.cumsum(valid_mask).reshape(valid_mask.shape) - 1
        order = np.lexsort([self.field("is_new"), self.field("node")])
        self._places = np.take_along_axis(self._places, order, axis=1)
        self.nodes = self.field("node")
        self.present = self.nodes != np.hstack([~self.nodes[:, :1], self.nodes[:, :-1]])

    @classmethod
    def in_slices(cls, batches: Batches) -> Iterator[tuple[pa.RecordBatch, "Members"]]:
        """Split the batches into size-limited slices and yield each slice with its members."""
        for batch in batches:
            sizes = batch["members"].value_lengths().to_numpy()
            yield from (
                (sub_batch, cls(sub_batch))
                for sub_batch in split_batch(batch, sizes, _MAX_MEMBERS_PER_BATCH)
            )

    def field(self, name: str) -> np.ndarray:
        """Return the value of field ``name`` for each member."""
        return self._flat.field(name).to_numpy(zero_copy_only=False)[self._places]

    def vectors(self) -> np.ndarray:
        """Return the decoded vector of each member."""
        codes = self._flat.field("code").take(self._places.ravel())
        return decode(codes).reshape(*self.nodes.shape, -1)


def decode(codes: pa.Array) -> np.ndarray:
    """Decode quantized codes into a matrix with one vector per row."""
    return (
        flatten_bytes(codes)[0]
        .view(_QUANTIZED_DTYPE)
        .astype(float)
        .reshape(len(codes), -1)
    )


def pairwise_cosine_similarity(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute the cosine similarity of every left and right vector pair, batched by group.

    Dot products of 16-bit integers are exact in double precision, so a pair gets an identical
    score in every group. ``top_k_edges`` relies on this to deduplicate edges.
    """
    left_norms, right_norms = (
        np.sqrt(np.einsum("gid,gid->gi", v, v)) for v in (left, right)
    )
    norms = np.maximum(left_norms[:, :, None] * right_norms[:, None, :], 1.0)
    return left @ right.transpose(0, 2, 1) / norms


def _build_neighbourhoods(nodes: DataFrame, edges: DataFrame, degree: int) -> DataFrame:
    """Return ``node, members`` with each node, its neighbours and its nearest reverse neighbours.

    A member's ``floor`` is the score that a candidate edge from that member must exceed.
    """
    incoming_window = Window.partitionBy("neighbour").orderBy(F.desc("score"), "node")
    incoming = edges.withColumn("rank", F.row_number().over(incoming_window))
    outgoing = edges.select("node", "neighbour", "is_new").toDF(
        "group", "node", "is_new"
    )
    memberships = outgoing.union(
        incoming.filter(F.col("rank") <= degree).select("neighbour", "node", "is_new")
    ).union(nodes.select("node", "node", F.lit(False)))
    thresholds = edges.filter(F.col("rank") == degree).select(
        "node", F.col("score").alias("floor")
    )
    node_attributes = nodes.join(thresholds, "node", "left").fillna(
        {"floor": NO_SCORE_THRESHOLD}
    )
    hot_nodes = find_hot_keys(outgoing, ["node"])
    return _collect_group_members(
        balanced_join(
            memberships,
            node_attributes,
            ["node"],
            "inner",
            hot=hot_nodes,
            row_id=["group"],
        )
    )


def _collect_group_members(memberships: DataFrame) -> DataFrame:
    # Map-side aggregation would not help, since a group's members are spread across partitions.
    members = F.collect_list(F.struct("node", "code", "floor", "is_new")).alias(
        "members"
    )
    return (
        memberships.repartition("group")
        .groupBy(F.col("group").alias("node"))
        .agg(members)
    )


def _generate_candidate_edges(
    groups: DataFrame, candidates_per_member: int
) -> DataFrame:
    """Return ``node, neighbour, score`` for each member's most similar nodes within its group."""

    def score_batches(batches: Batches) -> Batches:
        for _, members in Members.in_slices(batches):
            yield _top_k_candidates(members, max(candidates_per_member, 1))

    return map_batches(groups.select("members"), score_batches, EDGE_SCHEMA)


def _top_k_candidates(members: Members, k: int) -> pa.RecordBatch:
    """Return up to ``k`` candidate edges per member, skipping old pairs as already compared."""
    nodes = members.nodes
    is_new = members.field("is_new")
    vectors = members.vectors()
    pair_mask = members.present[:, :, None] & members.present[:, None, :]
    pair_mask &= (is_new[:, :, None] | is_new[:, None, :]) & ~np.eye(
        nodes.shape[1], dtype=bool
    )
    scores = np.where(
        pair_mask, pairwise_cosine_similarity(vectors, vectors), NO_SCORE_THRESHOLD
    )
    thresholds = members.field("floor")
    candidates = []
    for _ in range(k):
        best_indices = scores.argmax(axis=2)[:, :, None]
        best_scores = np.take_along_axis(scores, best_indices, axis=2)[:, :, 0]
        np.put_along_axis(scores, best_indices, NO_SCORE_THRESHOLD, axis=2)
        neighbours = np.take_along_axis(nodes, best_indices[:, :, 0], axis=1)
        above_threshold = best_scores > thresholds
        candidates.append(
            [
                nodes[above_threshold],
                neighbours[above_threshold],
                best_scores[above_threshold],
            ]
        )
    return pa.record_batch(
        [np.concatenate(column) for column in zip(*candidates)], schema=EDGE_SCHEMA
    )
