import random
from itertools import combinations

import numpy as np
import pytest

from tests.llm import brute_force
from tests.llm.support import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    prose,
    table,
    with_conflicting_columns,
)
from tests.support.tables import to_sorted_tuples
from turnout.llm import hamming_trie, jobs, simhash
from turnout.llm.hamming_join import find_hamming_edges
from turnout.llm.hamming_trie import ErrorBudget, connect_near_keys


def make_clustered_keys(
    seed: int, num_clusters: int, cluster_size: int, max_flips: int
) -> list[int]:
    """Generate distinct unsigned keys by flipping a few bits of random cluster centres."""
    rng = random.Random(seed)
    keys = {0, 2**63, 2**64 - 1}
    for centre in [rng.getrandbits(64) for _ in range(num_clusters)]:
        for _ in range(cluster_size):
            flips = rng.sample(range(64), rng.randint(1, max_flips))
            keys.add(centre ^ sum(1 << bit for bit in flips))
    return sorted(keys)


def rotate_left(keys: np.ndarray, shift: int) -> np.ndarray:
    return keys << shift | keys >> (64 - shift) % 64


def test_error_budget_allows_every_mask_at_max_distance_in_some_rotation():
    budget = ErrorBudget(4)
    masks = np.fromiter(
        map(sum, combinations([1 << bit for bit in range(64)], 4)), np.uint64
    )
    assert np.any(
        [budget.allows(rotate_left(masks, shift)) for shift in budget.rotations], axis=0
    ).all()
    assert not budget.allows(np.array([0b11111], np.uint64)).any()


@pytest.mark.parametrize("max_distance", [0, 1, 4, 7])
def test_trie_components_match_brute_force(max_distance):
    values = make_clustered_keys(max_distance, 60, 25, 6)
    budget = ErrorBudget(max_distance)
    edges = []
    for shift in budget.rotations:
        keys = rotate_left(np.array(values, np.uint64), shift)
        order = np.argsort(keys)
        roots = connect_near_keys(
            keys[order], np.array([0, len(keys)]), np.array([False]), budget
        )
        edges += zip(order, order[roots])
    nodes = range(len(values))
    expected = brute_force.connected_components(
        nodes, brute_force.find_near_pairs(values, max_distance)
    )
    assert brute_force.connected_components(nodes, edges) == expected


def test_dense_cluster_avoids_all_pairs_comparison(monkeypatch):
    keys = np.arange(1 << 16, dtype=np.uint64)
    pair_counts = []
    original_child_pairs = hamming_trie._child_pairs

    def spy_child_pairs(keys, pairs):
        pair_counts.append(pairs.shape[1])
        return original_child_pairs(keys, pairs)

    monkeypatch.setattr(hamming_trie, "_child_pairs", spy_child_pairs)
    roots = connect_near_keys(
        keys, np.array([0, len(keys)]), np.array([False]), ErrorBudget(4)
    )
    assert not roots.any()
    # Every key has over 2,500 neighbours within Hamming distance 4.
    assert sum(pair_counts) < 150 * len(keys)


@pytest.mark.parametrize("max_cell_keys", [1000, 14])
def test_splitting_oversized_cells_preserves_components(spark, max_cell_keys):
    values = make_clustered_keys(9, 6, 40, 5)
    signed = np.array(values, np.uint64).view(np.int64).tolist()
    edges = find_hamming_edges(
        table(spark, "fingerprint long", zip(signed)), 4, max_cell_keys
    ).collect()
    pairs = [(signed[a], signed[b]) for a, b in brute_force.find_near_pairs(values, 4)]
    assert brute_force.connected_components(
        signed, edges
    ) == brute_force.connected_components(signed, pairs)


def assert_groups_match_brute_force(result_df, texts):
    groups = brute_force.simhash_components(texts)
    assert to_sorted_tuples(result_df) == [
        (doc_id, f"{brute_force.compute_simhash(text):016x}", groups[doc_id])
        for doc_id, text in sorted(texts.items())
    ]


def test_groups_match_brute_force_on_edge_cases_and_skewed_data(large_spark):
    words = prose(0, 400).split()
    near_duplicates = [
        " ".join([*words[:i], "changed", *words[i:]]) for i in range(0, 400, 10)
    ]
    other_texts = [
        "two Shingles tie on bits",
        "TWO shingles\ttie on\nbits",
        prose(1, 100_000),
    ]
    texts = dict(
        enumerate(
            [*EDGE_CASE_TEXTS, *near_duplicates, *other_texts, *[prose(2)] * 40], -7
        )
    )
    docs_df = with_conflicting_columns(
        table(large_spark, DOCUMENT_SCHEMA, texts.items())
    )
    assert_groups_match_brute_force(simhash.near_duplicate_groups(docs_df), texts)


def test_null_and_duplicate_ids(spark):
    text_a, text_b, text_c = map(prose, range(3))
    rows = [
        (None, text_a),
        (None, text_b),
        (None, text_b),
        (5, text_a),
        (5, text_a),
        (5, text_c),
        (6, text_a.upper()),
    ]
    docs_df = with_conflicting_columns(table(spark, DOCUMENT_SCHEMA, rows))
    groups_df = simhash.near_duplicate_groups(docs_df).select("doc_id", "component_id")
    assert to_sorted_tuples(groups_df) == [
        (None, None),
        (None, None),
        (None, 5),
        *[(5, 5)] * 3,
        (6, 5),
    ]

    deduplicated_df = simhash.remove_near_duplicates(docs_df)
    assert deduplicated_df.dtypes == docs_df.dtypes
    assert to_sorted_tuples(
        deduplicated_df.select("doc_id", "text", "fingerprint")
    ) == [
        (*row, "extra fingerprint")
        for row in [(None, text_b), *sorted([(5, text_a), (5, text_c)])]
    ]


def test_empty_table(spark):
    assert simhash.near_duplicate_groups(table(spark, DOCUMENT_SCHEMA, [])).count() == 0


def test_job_matches_brute_force(spark, sample_corpus, sample_documents):
    texts = {doc["doc_id"]: doc["text"] for doc in sample_documents}
    assert_groups_match_brute_force(jobs.simhash_groups(spark, sample_corpus), texts)
