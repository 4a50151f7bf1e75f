import hashlib

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.support import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    reference_token_ids,
    prose,
    table,
    tokenizer,
    with_conflicting_columns,
)
from tests.support.tables import to_sorted_tuples
from turnout.llm import jobs, tokens
from turnout.llm.bpe import (
    BytePairCodec,
    MergeTable,
    RankSegmentTrees,
    decode_documents,
)
from turnout.llm.tokens import (
    HuggingFaceEncoder,
    encode_documents,
    pack_ids,
    unpack_ids,
)

TEXT_FRAGMENTS = [
    *" \n\t\r.,'sat1é\u00a0\u2003\u0301Σ한",
    "  ",
    "'ll",
    "the",
    "<|endoftext|>",
]
TEXT_STRATEGY = st.lists(
    st.sampled_from(TEXT_FRAGMENTS) | st.characters(codec="utf-8")
).map("".join)
DETERMINISTIC_SETTINGS = settings(
    deadline=None, derandomize=True, database=None, max_examples=150
)


@pytest.fixture(scope="module")
def codec(byte_vocabulary):
    return BytePairCodec(byte_vocabulary)


@pytest.fixture(scope="module")
def encoders(codec, byte_vocabulary, word_vocabulary):
    paths = (byte_vocabulary, word_vocabulary)
    return [
        (codec, byte_vocabulary),
        *[(HuggingFaceEncoder(path), path) for path in paths],
    ]


def assert_matches_reference_tokenizer(encoders, texts):
    for encoder, vocabulary in encoders:
        actual = map(
            unpack_ids, encoder.encode(pa.array(texts, pa.string())).to_pylist()
        )
        assert list(actual) == [reference_token_ids(vocabulary, text) for text in texts]


def test_segment_tree_returns_leftmost_min_rank_after_each_update():
    rng = np.random.default_rng(0)
    ranks = rng.integers(0, 6, (20, 16))
    rows = np.arange(20)
    trees = RankSegmentTrees(ranks)
    for _ in range(100):
        positions = rng.integers(0, 16, 20)
        ranks[rows, positions] = rng.integers(0, 6, 20)
        trees.update(rows, positions, ranks[rows, positions])
        assert np.array_equal(
            trees.lowest(rows), [ranks.min(axis=1), ranks.argmin(axis=1)]
        )


def test_overlapping_equal_pairs_merge_leftmost_first():
    merges = MergeTable([(0, 0, 1), (1, 0, 2)], vocabulary_size=3)
    symbols = np.array([[3, 0, 0, 0, 0, 0, 3, 3]])
    merges.apply(symbols)
    assert symbols[symbols != merges.blank].tolist() == [1, 2]


@DETERMINISTIC_SETTINGS
@given(st.lists(TEXT_STRATEGY))
def test_encode_matches_reference_on_arbitrary_text(encoders, texts):
    assert_matches_reference_tokenizer(encoders, texts)


def test_encode_matches_reference_on_edge_case_and_long_texts(encoders):
    long_word = prose(1, 4000).replace(" ", "")
    long_texts = [prose(0, 50_000), long_word, "a" * 20_001, " " * 999]
    assert_matches_reference_tokenizer(encoders, [*EDGE_CASE_TEXTS, *long_texts])


def test_word_cache_eviction_does_not_change_encoding(encoders, monkeypatch):
    monkeypatch.setattr(tokens, "_MAX_REMEMBERED_BYTES", 500)
    for seed in range(20):
        assert_matches_reference_tokenizer(encoders, [prose(seed % 7)])


@DETERMINISTIC_SETTINGS
@given(st.lists(st.integers(0, 300) | st.integers(50_000, 50_300)))
def test_decode_matches_reference_on_arbitrary_ids(codec, byte_vocabulary, ids):
    expected = tokenizer(byte_vocabulary).decode(ids, skip_special_tokens=False)
    assert codec.decode(pa.array([pack_ids(ids), None])).to_pylist() == [expected, ""]


def test_rejects_non_byte_level_tokenizer(word_vocabulary):
    with pytest.raises(ValueError, match="byte-level"):
        BytePairCodec(word_vocabulary)


@pytest.mark.parametrize(
    "rows", [[], [(None, "no id"), (0, "same"), (0, "same"), (1, None)]]
)
def test_round_trip_preserves_every_row(spark, codec, rows):
    docs = with_conflicting_columns(table(spark, DOCUMENT_SCHEMA, rows))
    decoded = decode_documents(encode_documents(docs, codec), codec)
    assert to_sorted_tuples(decoded.drop("ids")) == [
        (doc_id, text or "") for doc_id, text in rows
    ]


def test_job_digests_match_reference_tokenizer(
    spark, sample_corpus, sample_documents, byte_vocabulary
):
    def expected_row(doc):
        ids = reference_token_ids(byte_vocabulary, doc["text"])
        digests = [
            hashlib.sha256(x).hexdigest() for x in (pack_ids(ids), doc["text"].encode())
        ]
        return doc["doc_id"], len(ids), *digests

    actual = to_sorted_tuples(jobs.bpe_round_trip(spark, sample_corpus))
    assert actual == sorted(map(expected_row, sample_documents))
