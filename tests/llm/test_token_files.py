import zlib
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
from pyspark.errors import AnalysisException

from tests.llm.support import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    reference_token_ids,
    prose,
    table,
    with_conflicting_columns,
)
from tests.support.tables import to_sorted_tuples
from turnout.llm import jobs
from turnout.llm.token_files import TokenShard, read_token_files, write_token_files
from turnout.llm.tokens import HuggingFaceEncoder, pack_ids, unpack_ids

# "!" has the same token ID as the end-of-document marker.
TEXTS = [
    "!",
    "wow ! !",
    *EDGE_CASE_TEXTS,
    prose(0, 20_000),
    *[prose(n, n) for n in range(40)],
]
ROWS = [(None, "first"), (-9, "twice"), (-9, "twice"), *enumerate(TEXTS, -3)]


@pytest.fixture(scope="module")
def encoder(byte_vocabulary):
    return HuggingFaceEncoder(byte_vocabulary)


@pytest.fixture(scope="module")
def written(large_spark, encoder, tmp_path_factory):
    output_dir = tmp_path_factory.mktemp("tokens") / "with space"
    docs_df = with_conflicting_columns(
        table(large_spark, DOCUMENT_SCHEMA, reversed(ROWS))
    )
    manifest_df = write_token_files(
        docs_df, str(output_dir), encoder, 0, 16, sequences_per_batch=4
    )
    return output_dir, manifest_df.orderBy("shard").collect()


def test_round_trip_preserves_tokens_and_document_order(
    spark, written, byte_vocabulary
):
    output_dir, manifest = written
    expected_ids = [
        [*reference_token_ids(byte_vocabulary, text), 0] for _, text in ROWS
    ]
    rows = read_token_files(spark, str(output_dir)).orderBy("start").collect()
    assert len(manifest) > 1
    assert [row.doc_id for row in rows] == [doc_id for doc_id, _ in ROWS]
    assert [unpack_ids(row.ids) for row in rows] == expected_ids
    assert [row.start for row in rows] == [0, *accumulate(map(len, expected_ids[:-1]))]


def test_sequences_have_fixed_length_and_are_padded_only_at_shard_end(
    written, byte_vocabulary
):
    token_stream = []
    for entry in written[1]:
        shard = TokenShard(entry.uri)
        assert len(shard) == entry.n_sequences
        for sequence_number, (ids, mask) in enumerate(shard, 1):
            assert len(ids) == len(mask) == 16
            assert mask.true_count == 16 or sequence_number == len(shard)
            token_stream += ids[np.array(mask)].tolist()
    assert token_stream == [
        i for _, text in ROWS for i in [*reference_token_ids(byte_vocabulary, text), 0]
    ]


def test_random_access_is_zero_copy(written):
    shard = TokenShard(max(written[1], key=lambda entry: entry.n_tokens).uri)
    bytes_before = pa.total_allocated_bytes()
    sequences = [shard[index] for index in (-1, 700, 3)]
    assert pa.total_allocated_bytes() <= bytes_before
    assert all(ids.dtype == np.uint16 and not ids.flags.owndata for ids, _ in sequences)


def test_existing_output_raises_and_is_not_overwritten(spark, written, encoder):
    output_dir, _ = written
    original_files = {path: path.read_bytes() for path in output_dir.glob("*.arrow")}
    with pytest.raises(AnalysisException, match="already exists"):
        write_token_files(
            table(spark, DOCUMENT_SCHEMA, [(1, "new")]), str(output_dir), encoder, 0
        )
    assert {
        path: path.read_bytes() for path in output_dir.glob("*.arrow")
    } == original_files


def test_large_token_ids_use_wider_dtype(spark, encoder, tmp_path):
    write_token_files(
        table(spark, DOCUMENT_SCHEMA, [(1, "")]), str(tmp_path), encoder, end_id=70_000
    )
    assert to_sorted_tuples(read_token_files(spark, str(tmp_path))) == [
        (1, 0, pack_ids([70_000]))
    ]


def test_empty_table(spark, encoder, tmp_path):
    assert (
        write_token_files(
            table(spark, DOCUMENT_SCHEMA, []), str(tmp_path), encoder, 0
        ).count()
        == 0
    )
    assert read_token_files(spark, str(tmp_path)).count() == 0


def test_job_matches_reference_tokenizer(
    spark, sample_corpus, sample_documents, byte_vocabulary
):
    expected, start = [], 0
    for doc in sorted(sample_documents, key=lambda doc: doc["doc_id"]):
        ids = [*reference_token_ids(byte_vocabulary, doc["text"]), 0]
        expected.append((doc["doc_id"], start, len(ids), zlib.crc32(pack_ids(ids))))
        start += len(ids)
    assert to_sorted_tuples(jobs.token_file_export(spark, sample_corpus)) == expected
