import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.support import table, with_conflicting_columns
from tests.support.tables import to_sorted_tuples
from turnout.llm import jobs
from turnout.llm.graph_search import search_graph
from turnout.llm.neighbour_graph import NNDescentSettings, build_graph
from turnout.llm.recall import LowRecallError, measure_recall, search_with_target_recall

VECTOR_SCHEMA = "vec_id long, embedding array<float>"


def brute_force_knn(
    vectors: np.ndarray, queries: np.ndarray, k: int, self_indices=None
):
    """Return the indices of each query's ``k`` nearest vectors and the cosine similarity matrix."""
    matrices = map(np.float64, (queries, vectors))
    normalized = [
        matrix / np.linalg.norm(matrix, axis=1, keepdims=True) for matrix in matrices
    ]
    similarities = normalized[0] @ normalized[1].T
    if self_indices is not None:
        similarities[np.arange(len(self_indices)), self_indices] = -2
    return np.argsort(-similarities, axis=1, kind="stable")[:, :k], similarities


def test_job_meets_target_recall_with_exact_scores(spark, samples):
    sf_dir = f"{samples}/sf0.1"
    embeddings = (
        spark.read.parquet(f"{sf_dir}/embeddings.parquet").orderBy("vec_id").toPandas()
    )
    ids = embeddings.vec_id.to_numpy()
    vectors = np.stack(embeddings.embedding)
    query_indices = np.flatnonzero(ids % 50 == 0)
    nearest, similarities = brute_force_knn(
        vectors, vectors[query_indices], 5, query_indices
    )

    actual = np.array(
        to_sorted_tuples(jobs.embedding_neighbours(spark, sf_dir))
    ).reshape(len(query_indices), 5, 4)
    query_ids, ranks, vec_ids, scores = actual.transpose(2, 0, 1)
    positions = ids.searchsorted(vec_ids)
    assert (query_ids.T == ids[query_indices]).all() and (
        ranks == [1, 2, 3, 4, 5]
    ).all()
    assert scores == pytest.approx(
        np.take_along_axis(similarities, positions, axis=1), abs=1e-12
    )
    assert (np.diff(scores) <= 0).all()
    assert np.mean([np.isin(*pair) for pair in zip(nearest, positions)]) >= 0.95


def test_nn_descent_and_out_of_sample_search_find_true_neighbours(spark):
    vectors, queries = np.split(np.random.default_rng(0).normal(size=(3040, 6)), [3000])
    settings = NNDescentSettings(degree=10)
    graph = build_graph(
        table(spark, VECTOR_SCHEMA, enumerate(vectors.tolist())), settings
    )

    id_by_node = dict(graph.rows.select("node", "vec_id").collect())
    adjacency = graph.neighbourhoods.select(
        "node", F.col("members.node").alias("members")
    ).collect()
    nearest, _ = brute_force_knn(vectors, vectors, 5, np.arange(len(vectors)))
    assert len(adjacency) == len(vectors)
    assert max(len(members) for _, members in adjacency) <= 2 * settings.degree + 1
    hits = [
        np.isin(nearest[id_by_node[node]], [*map(id_by_node.get, members)])
        for node, members in adjacency
    ]
    assert np.mean(hits) >= 0.9

    queries_df = table(spark, VECTOR_SCHEMA, enumerate(queries.tolist(), len(vectors)))
    result = search_graph(graph, queries_df, 5, beam_width=32)
    actual = np.array(to_sorted_tuples(result))[:, 2].reshape(-1, 5)
    nearest, _ = brute_force_knn(vectors, queries, 5)
    assert np.mean(actual == nearest) >= 0.95

    top3_recall = np.mean([np.isin(*pair) for pair in zip(nearest, actual[:, :3])])
    assert (
        measure_recall(graph, queries_df, result.where("rank <= 3"), 5) == top3_recall
    )


def test_beam_width_increases_when_recall_is_below_target(spark):
    vectors, queries = np.split(np.random.default_rng(1).normal(size=(840, 24)), [800])
    settings = NNDescentSettings(degree=8, max_iterations=3)
    graph = build_graph(
        table(spark, VECTOR_SCHEMA, enumerate(vectors.tolist())), settings
    )
    queries_df = table(spark, VECTOR_SCHEMA, enumerate(queries.tolist(), len(vectors)))
    with pytest.raises(LowRecallError):
        search_with_target_recall(
            graph, queries_df, 5, beam_width=12, max_beam_width=12
        )

    search = search_with_target_recall(graph, queries_df, 5, beam_width=16)
    actual = np.array(to_sorted_tuples(search.found))[:, 2].reshape(-1, 5)
    nearest, _ = brute_force_knn(vectors, queries, 5)
    assert search.beam_width > 16
    assert (
        search.recall
        == np.mean([np.isin(*pair) for pair in zip(nearest, actual)])
        >= 0.9
    )


def test_recall_margin_applies_only_when_queries_are_sampled(spark, monkeypatch):
    graph = build_graph(table(spark, VECTOR_SCHEMA, [(0, [1.0, 0.0]), (1, [0.0, 1.0])]))
    ids = [row.id for row in spark.range(2, 1202).orderBy(F.xxhash64("id")).collect()]

    def fake_search_graph(graph, queries, count, beam_width):
        # With beam width 1, recall is 90.5% on the first 1,000 queries but 88.75% overall.
        is_missed = F.col("query_id").isin(ids[905:1040] if beam_width == 1 else [])
        result_columns = {
            "vec_id": is_missed.cast("long"),
            "score": (~is_missed).cast("double"),
        }
        return (
            queries.select("vec_id")
            .toDF("query_id")
            .distinct()
            .withColumns(result_columns)
        )

    def run_search(query_ids, **kwargs):
        queries_df = table(
            spark, VECTOR_SCHEMA, [(query_id, [1.0, 0.0]) for query_id in query_ids]
        )
        search = search_with_target_recall(graph, queries_df, 1, beam_width=1, **kwargs)
        return search.recall, search.beam_width

    monkeypatch.setattr("turnout.llm.recall.search_graph", fake_search_graph)
    assert run_search(ids) == (1, 2)
    assert run_search(ids[:1000] * 2) == (0.905, 1)
    with pytest.raises(LowRecallError, match=r"0\.905 \(at least 0\.872\)"):
        run_search(ids, max_beam_width=1)


def test_duplicate_rows_and_ids_do_not_lower_measured_recall(spark):
    rows = [
        (0, [1.0, 0.0]),
        *[(1, [9.0, 1.0])] * 7,
        (1, [8.0, 1.0]),
        (2, [1.0, 1.0]),
        (3, [-1.0]),
    ]
    vectors = table(spark, VECTOR_SCHEMA, rows)
    search = search_with_target_recall(
        build_graph(vectors), vectors, 2, min_recall=1, max_beam_width=1
    )
    assert search.recall == 1 and search.found.count() == 8


def test_excludes_invalid_vectors_and_breaks_ties_by_id(large_spark):
    invalid = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, float("nan")],
        [float("-inf"), 1.0],
    ]
    rows = [
        *enumerate(invalid),
        (None, [1.0, 0.0]),
        *[(n, [1.0, 0.0]) for n in range(100, 200)],
    ]
    rows += [
        (10, [0.0, 1e-30]),
        *[(11, [0.0, 3e38])] * 2,
        (12, [-1.0]),
        (13, [3.0, 4.0]),
    ]
    vectors = with_conflicting_columns(table(large_spark, VECTOR_SCHEMA, rows))
    queries = vectors.where(
        "vec_id IS NULL OR vec_id <= 10 OR vec_id IN (12, 101, 150)"
    )
    assert to_sorted_tuples(search_graph(build_graph(vectors), queries, 3)) == [
        *[(10, 1, 11, 1.0), (10, 2, 13, 0.8), (10, 3, 12, 0.0)],
        *[(12, 1, 10, 0.0), (12, 2, 11, 0.0), (12, 3, 13, -0.6)],
        *[(101, 1, 100, 1.0), (101, 2, 102, 1.0), (101, 3, 103, 1.0)],
        *[(150, 1, 100, 1.0), (150, 2, 101, 1.0), (150, 3, 102, 1.0)],
    ]


@pytest.mark.parametrize(
    "rows, expected",
    [
        ([], []),
        ([(1, [1.0])], []),
        ([(1, [1.0]), (2, [-2.0])], [(1, 1, 2, -1.0), (2, 1, 1, -1.0)]),
    ],
)
def test_returns_all_candidates_when_fewer_than_k(spark, rows, expected):
    vectors = table(spark, VECTOR_SCHEMA, rows)
    assert to_sorted_tuples(search_graph(build_graph(vectors), vectors, 5)) == expected


@pytest.mark.parametrize("rows", [[], [(0, [1.0]), (50, None), (None, [1.0])]])
def test_job_returns_no_rows_when_there_are_no_neighbours(spark, tmp_path, rows):
    table(spark, VECTOR_SCHEMA, rows).write.parquet(f"{tmp_path}/embeddings.parquet")
    assert jobs.embedding_neighbours(spark, str(tmp_path)).isEmpty()
