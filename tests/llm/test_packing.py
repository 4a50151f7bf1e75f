import random
import zlib
from collections import Counter, defaultdict

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.llm import brute_force
from tests.llm.support import reference_token_ids, table
from tests.support.tables import to_sorted_tuples
from turnout.llm import jobs
from turnout.llm.packing import (
    assemble_sequences,
    chunk_documents,
    assign_chunks_to_sequences,
    plan_best_fit,
)
from turnout.llm.tokens import pack_ids, unpack_ids

ENCODED_SCHEMA = "doc_id long, ids binary"
CHUNK_SCHEMA = "doc_id long, piece int, length long"


def contiguous_sequence_lengths(rows) -> list[int]:
    sequence_lengths = defaultdict(int)
    for row in sorted(rows, key=lambda row: row.offset):
        assert row.offset == sequence_lengths[row.sequence_id]
        sequence_lengths[row.sequence_id] += row.length
    assert sorted(sequence_lengths) == list(range(len(sequence_lengths)))
    return sorted(sequence_lengths.values())


@settings(deadline=None, derandomize=True, database=None, max_examples=300)
@given(st.integers(1, 40), st.dictionaries(st.integers(1, 40), st.integers(1, 12)))
def test_plan_matches_sequential_best_fit(capacity, counts):
    counts = Counter(
        {length: count for length, count in counts.items() if length <= capacity}
    )
    sequence_lengths = defaultdict(int)
    for step in plan_best_fit(counts, capacity):
        for i in range(step.end_rank - step.first_rank):
            sequence_lengths[
                step.first_sequence + i // step.per_sequence
            ] += step.length
    assert sorted(sequence_lengths.values()) == brute_force.best_fit_bin_sizes(
        counts.elements(), capacity
    )


def test_plan_size_is_bounded_for_trillions_of_chunks():
    rng = random.Random(0)
    counts = {length: rng.randrange(1, 10**9) for length in range(1, 4097)}
    assert len(list(plan_best_fit(counts, 4096))) < 12 * 4096


def test_assigns_every_row_with_skewed_lengths_and_null_or_duplicate_ids(large_spark):
    rng = random.Random(1)
    rows = [(doc_id, 0, rng.choice([7, rng.randint(1, 64)])) for doc_id in range(600)]
    rows += [(None, 0, 5), (None, None, 5), *[(1, 0, 9)] * 30]
    conflicting_names = ["rank", "salt", "row", "count", "offset", "sequence_id"]
    extra_columns = dict.fromkeys(conflicting_names, F.lit("extra"))
    packed = assign_chunks_to_sequences(
        table(large_spark, CHUNK_SCHEMA, rows).withColumns(extra_columns), 64
    ).collect()
    assert Counter(row[:4] for row in packed) == Counter(
        (*row, "extra") for row in rows
    )
    assert contiguous_sequence_lengths(packed) == brute_force.best_fit_bin_sizes(
        [row[2] for row in rows], 64
    )


def test_splits_only_documents_exceeding_capacity(spark):
    docs = [(1, None), (2, b""), *[(n, pack_ids(range(10, 10 + n))) for n in (3, 4, 7)]]
    chunks = to_sorted_tuples(
        chunk_documents(table(spark, ENCODED_SCHEMA, docs), capacity=4, end_id=1)
    )
    assert [(*row[:4], unpack_ids(row[4])) for row in chunks] == [
        (1, 0, 0, 1, [1]),
        (2, 0, 0, 1, [1]),
        (3, 0, 0, 4, [10, 11, 12, 1]),
        (4, 0, 0, 4, [10, 11, 12, 13]),
        (4, 1, 4, 1, [1]),
        (7, 0, 0, 4, [10, 11, 12, 13]),
        (7, 1, 4, 4, [14, 15, 16, 1]),
    ]


def test_chunking_long_document_preserves_all_tokens(spark):
    docs = table(spark, ENCODED_SCHEMA, [(1, pack_ids(range(2_000_000)))])
    chunks = to_sorted_tuples(chunk_documents(docs, 4096, end_id=2_000_000))
    assert b"".join(row[4] for row in chunks) == pack_ids(range(2_000_001))


def test_assembles_chunks_in_offset_order(spark):
    docs = [
        (doc_id, pack_ids([doc_id] * size)) for doc_id, size in [(7, 4), (8, 3), (9, 2)]
    ]
    packed = assign_chunks_to_sequences(
        chunk_documents(table(spark, ENCODED_SCHEMA, docs), 8, end_id=1), 8
    )
    assert [
        (unpack_ids(row[1]), *row[2:])
        for row in to_sorted_tuples(assemble_sequences(packed))
    ] == [
        ([7, 7, 7, 7, 1, 9, 9, 1], [7, 9], [0, 5]),
        ([8, 8, 8, 1], [8], [0]),
    ]


@pytest.mark.parametrize("length", [None, 0, 9])
def test_rejects_invalid_chunk_lengths(spark, length):
    with pytest.raises(ValueError, match="no length from 1 to 8"):
        assign_chunks_to_sequences(table(spark, CHUNK_SCHEMA, [(1, 0, length)]), 8)


def test_empty_table(spark):
    assert (
        assign_chunks_to_sequences(
            chunk_documents(table(spark, ENCODED_SCHEMA, []), 8, 1), 8
        ).count()
        == 0
    )


def test_job_packs_reference_token_ids(
    spark, sample_corpus, sample_documents, word_vocabulary
):
    expected = []
    for doc in sample_documents:
        ids = [*reference_token_ids(word_vocabulary, doc["text"]), 1]
        for chunk_index, start in enumerate(range(0, len(ids), 4096)):
            chunk = ids[start : start + 4096]
            expected.append(
                (
                    doc["doc_id"],
                    chunk_index,
                    start,
                    len(chunk),
                    zlib.crc32(pack_ids(chunk)),
                )
            )
    packed = jobs.best_fit_packing(spark, sample_corpus).collect()
    assert sorted(row[:5] for row in packed) == sorted(expected)
    assert contiguous_sequence_lengths(packed) == brute_force.best_fit_bin_sizes(
        [row[3] for row in expected], 4096
    )
