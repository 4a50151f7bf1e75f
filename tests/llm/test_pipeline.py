import pytest

import corpus_pipeline
from tests.llm import brute_force
from tests.llm.support import (
    reference_token_ids,
    prose,
    table,
    with_conflicting_columns,
)
from tests.support.tables import to_sorted_tuples
from turnout.llm.tokens import unpack_ids

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

SHARED_PASSAGE = "\n".join(prose(seed, 20) for seed in (101, 102, 103))
LONG_TEXT = prose(104, 30_000)
TEXTS = {
    1: f"{prose(1)}\n{SHARED_PASSAGE}",
    2: f"{SHARED_PASSAGE}\n{prose(2)}",
    3: SHARED_PASSAGE,
    4: LONG_TEXT,
    5: f"{LONG_TEXT} and more",
    6: prose(6),
    7: prose(6),
    8: "too short",
    9: "buy now " * 50,
    10: None,
    11: "",
    None: prose(12),
}
EXPECTED_TEXTS = {1: TEXTS[1], 2: prose(2), 4: LONG_TEXT, 6: prose(6), None: prose(12)}


@pytest.fixture(scope="module")
def planted(spark, tmp_path_factory):
    sf_dir = tmp_path_factory.mktemp("planted")
    rows = [(n, text, None, n and "site", len(text or "")) for n, text in TEXTS.items()]
    docs = with_conflicting_columns(table(spark, DOCUMENT_SCHEMA, [*rows, rows[0]]))
    docs.write.parquet(f"{sf_dir}/documents.parquet")
    return str(sf_dir)


def token_ids_by_document(packed) -> dict[int | None, list[int]]:
    ids = {}
    for chunk in packed.orderBy("piece").collect():
        ids.setdefault(chunk.doc_id, []).extend(unpack_ids(chunk.ids))
    return ids


def test_each_stage_returns_expected_rows_and_filters_preserve_schema(
    spark, planted, word_vocabulary, tmp_path
):
    docs = source = spark.read.parquet(f"{planted}/documents.parquet")
    expected_ids_by_stage = [
        [0, 1, 1, 2, 3, 4, 5, 6, 7],
        [0, 1, 1, 2, 4, 5, 6, 7],
        [0, 1, 2, 4, 6],
    ]
    *filter_stages, (_, pack_stage) = corpus_pipeline.STAGES
    for (name, stage), expected in zip(
        filter_stages, expected_ids_by_stage, strict=True
    ):
        stage(spark, docs, planted).write.parquet(str(tmp_path / name))
        docs = spark.read.parquet(str(tmp_path / name))
        rows = docs.collect()
        assert docs.schema == source.schema
        assert sorted(row.doc_id or 0 for row in rows) == expected
        assert all(
            row.n_chars == len(row.text) and row.key == "extra key" for row in rows
        )
    assert token_ids_by_document(pack_stage(spark, docs, planted)) == {
        doc_id: [*reference_token_ids(word_vocabulary, text), 1]
        for doc_id, text in EXPECTED_TEXTS.items()
    }


@pytest.mark.parametrize(
    "stage, ids_left",
    [
        (corpus_pipeline.drop_low_quality, [None, 3, 3]),
        (corpus_pipeline.drop_repeated_lines, [None, 1, 2, 3, 3]),
        (corpus_pipeline.drop_near_duplicates, [None, 1, 3]),
        (corpus_pipeline.pack_sequences, [None, 1, 2, 3, 3]),
    ],
)
def test_each_stage_handles_edge_case_rows_in_isolation(spark, stage, ids_left):
    rows = [(None, prose(0)), (1, None), (2, ""), (3, prose(3)), (3, prose(3))]
    result = stage(
        spark, with_conflicting_columns(table(spark, DOCUMENT_SCHEMA, rows)), ""
    )
    assert [row[0] for row in to_sorted_tuples(result)] == ids_left


def test_run_matches_brute_force(spark, samples, word_vocabulary):
    sf_dir = f"{samples}/sf0.001"
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    filtered = (
        corpus_pipeline.drop_low_quality(spark, docs, sf_dir)
        .select("doc_id", "text")
        .collect()
    )
    texts = {
        n: text
        for n, text in brute_force.deduplicated_lines(dict(filtered)).items()
        if text
    }
    canonical_ids = set(brute_force.simhash_components(texts).values())
    assert token_ids_by_document(corpus_pipeline.run(spark, sf_dir)) == {
        doc_id: [*reference_token_ids(word_vocabulary, texts[doc_id]), 1]
        for doc_id in canonical_ids
    }


def test_empty_table(spark, tmp_path):
    table(spark, DOCUMENT_SCHEMA, []).write.parquet(f"{tmp_path}/documents.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
