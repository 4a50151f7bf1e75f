"""Check the sharing graph and transfer chains against pure-Python references on synthetic data."""

import random
from collections import defaultdict

import pytest

from tests.support.sessions import counting_jobs
from tests.support.tables import (
    assert_same_rows,
    run_specification,
    to_sorted_tuples,
    write_input_tables,
)
from turnout.operators import chains, sharing
from turnout.sources.estate import ClubTables

# A long path, a hub, a cycle, random edges, and invalid edges (a self-loop and null endpoints).
_RNG = random.Random(0)
_PATH = _RNG.sample(range(1000, 1300), 300)
TRANSFER_EDGES = [
    *zip(_PATH, _PATH[1:]),
    *[(-5, guest) for guest in range(100, 250)] * 2,
    *[(300 + n, 300 + (n + 1) % 41) for n in range(41)],
    *[(_RNG.randrange(60), _RNG.randrange(60)) for _ in range(70)],
    (2**63 - 1, -(2**63)),
    (900, 900),
    (901, None),
    (None, 902),
]
LINKS = {edge for edge in TRANSFER_EDGES if len(set(edge) - {None}) == 2}
ADJACENCY = defaultdict(set)
for _giver, _taker in LINKS:
    ADJACENCY[_giver].add(_taker)
    ADJACENCY[_taker].add(_giver)


@pytest.fixture(scope="module")
def transfers(large_spark, tmp_path_factory):
    rows = [(None, None, sender, recipient) for sender, recipient in TRANSFER_EDGES]
    input_dir = write_input_tables(
        tmp_path_factory.mktemp("graph"), ticket_transfer=rows
    )
    return ClubTables.read(large_spark, input_dir).transfers


def shortest_distances_from(start):
    distances, queue = {start: 0}, [start]
    for fan in queue:
        for neighbour in ADJACENCY.get(fan, set()) - distances.keys():
            distances[neighbour] = distances[fan] + 1
            queue.append(neighbour)
    return distances


def test_sharing_circles_match_connected_components(transfers):
    holder_ids = range(0, 1300, 7)
    expected = []
    for fan in sorted(ADJACENCY):
        component = shortest_distances_from(fan).keys()
        expected.append(
            (fan, min(component), len(component), len(component & set(holder_ids)))
        )
    holders_df = transfers.sparkSession.range(0, 1300, 7).toDF("fan_id")
    assert (
        to_sorted_tuples(sharing.find_sharing_circles(transfers, holders_df))
        == expected
    )


def test_referrals_select_nearest_active_holder_and_break_ties_by_lowest_id(transfers):
    active_ids = {3, 17, 41, 240, 130, 300, 302, _PATH[0], _PATH[200], 5000}
    lapsed_ids = sorted((ADJACENCY.keys() | {900, 901, 5001}) - active_ids)
    expected = []
    for fan in lapsed_ids:
        distances = shortest_distances_from(fan)
        reachable = [
            (distances[holder], holder) for holder in active_ids & distances.keys()
        ]
        expected.append((fan, *min(reachable, default=(None, None))))
    holders_df = transfers.sparkSession.createDataFrame(
        [(fan, int(fan in active_ids)) for fan in [*active_ids, *lapsed_ids]],
        "fan_id long, resolved_fixtures long",
    )
    assert (
        to_sorted_tuples(sharing.find_referral_paths(transfers, holders_df)) == expected
    )


def test_referral_search_stops_early_once_lapsed_holders_are_reached(spark, tmp_path):
    transfer_rows = [
        (None, None, fan, fan + step) for fan in range(120) for step in (1, 2)
    ]
    transfers_df = ClubTables.read(
        spark, write_input_tables(tmp_path, ticket_transfer=transfer_rows)
    ).transfers
    schema = "fan_id long, resolved_fixtures long"
    holders_df = spark.createDataFrame([(0, 1), (1, 0), (999, 0)], schema)
    with counting_jobs(spark) as get_job_count:
        assert to_sorted_tuples(
            sharing.find_referral_paths(transfers_df, holders_df)
        ) == [(1, 1, 0), (999, None, None)]
        assert get_job_count() < 30


def test_source_rank_matches_pagerank_on_reversed_edges(transfers):
    senders_by_fan = {
        fan: [sender for sender, recipient in LINKS if recipient == fan]
        for fan in ADJACENCY
    }
    num_nodes = len(senders_by_fan)
    scores = dict.fromkeys(senders_by_fan, 1 / num_nodes)
    for _ in range(20):
        dangling_mass = sum(
            scores[fan] for fan in senders_by_fan if not senders_by_fan[fan]
        )
        contributions = dict.fromkeys(senders_by_fan, dangling_mass / num_nodes)
        for fan, senders in senders_by_fan.items():
            for sender in senders:
                contributions[sender] += scores[fan] / len(senders)
        scores = {
            fan: 0.15 / num_nodes + 0.85 * total for fan, total in contributions.items()
        }

    expected = [
        (
            fan,
            pytest.approx(scores[fan], rel=1e-10),
            sum(sender == fan for sender, _ in LINKS),
        )
        for fan in sorted(senders_by_fan)
    ]
    assert to_sorted_tuples(sharing.rank_ticket_sources(transfers)) == expected


def test_paginated_chain_resolution_matches_specification(spark, tmp_path):
    def make_timestamp(minute):
        return f"2024-05-01 12:{minute:02d}"

    linear_chain = [
        (1, None, 2**60 + n, 2**60 + n + 1, make_timestamp(n)) for n in range(12)
    ]
    cyclic_chain = [
        (2, None, n % 2, 1 - n % 2, make_timestamp(n * 7 % 11)) for n in range(11)
    ]
    # The chain starts on the second page, but fan 2's transfer on the first page must still apply.
    cross_page_chain = [
        (3, None, 2, 3, None),
        *[(3, None, 8, 9, make_timestamp(n)) for n in range(4)],
    ]
    cross_page_chain += [
        (3, None, 1, 2, make_timestamp(10)),
        (3, None, 2, 4, make_timestamp(11)),
        (3, None, 3, 3, make_timestamp(12)),
    ]
    null_purchaser_chain = [(4, None, 1, 2, make_timestamp(n)) for n in range(3)]
    purchaser_by_line = {1: 2**60, 2: 0, 3: 1, 4: None, 5: 1}
    input_dir = write_input_tables(
        tmp_path,
        ticket_line=[
            {"ticket_line_id": line, "purchaser_fan_id": fan}
            for line, fan in purchaser_by_line.items()
        ],
        ticket_transfer=[
            *linear_chain,
            *cyclic_chain,
            *cross_page_chain,
            *null_purchaser_chain,
            (5, None, 1, 2),
        ],
    )
    tables = ClubTables.read(spark, input_dir)
    resolved_df = chains.resolve_transfer_chains(
        tables.lines, tables.transfers, short_chain=2, page_rows=5
    )
    assert_same_rows(resolved_df, run_specification(input_dir, "transfer_chain_holder"))


def test_linear_chain_resolves_in_logarithmic_steps_regardless_of_timestamps(
    spark, tmp_path
):
    minutes = random.Random(1).sample(range(600), 200)
    timestamps = [f"2024-05-01 1{minute // 60}:{minute % 60:02d}" for minute in minutes]
    chain = [(1, None, n, n + 1, timestamp) for n, timestamp in enumerate(timestamps)]
    unreachable_cycle = [(1, None, 500 + n, 500 + (n + 1) % 3) for n in range(3)]
    line = {"ticket_line_id": 1, "purchaser_fan_id": 0}
    input_dir = write_input_tables(
        tmp_path, ticket_line=[line], ticket_transfer=chain + unreachable_cycle
    )
    tables = ClubTables.read(spark, input_dir)
    with counting_jobs(spark) as get_job_count:
        resolved_df = chains.resolve_transfer_chains(
            tables.lines, tables.transfers, short_chain=2, page_rows=8
        )
        assert to_sorted_tuples(resolved_df) == [(1, 0, 200, 200, 3)]
        assert get_job_count() < 120
