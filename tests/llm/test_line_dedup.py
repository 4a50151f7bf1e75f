import random

import pytest

from tests.llm import brute_force
from tests.llm.support import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    table,
    with_conflicting_columns,
)
from tests.support.sessions import get_physical_plan
from tests.support.tables import to_sorted_tuples
from turnout.llm.line_dedup import dedup_lines, remove_repeated_lines


def test_removes_repeated_windows_and_merges_overlapping_spans(spark):
    docs = [
        (2, "x\na\nb\nc\nd\ny\nb\n\nc\nd"),
        (1, "a\nb\nc\nd"),
        (3, "a\nb\nz\nc\nd"),
        (4, "q\nq\nq\nq"),
    ]
    assert to_sorted_tuples(dedup_lines(table(spark, DOCUMENT_SCHEMA, docs))) == [
        (1, "a\nb\nc\nd", 4, 0, []),
        (2, "x\ny", 10, 8, [(1, 4), (6, 9)]),
        (3, "a\nb\nz\nc\nd", 5, 0, []),
        (4, "q", 4, 3, [(1, 3)]),
    ]


@pytest.mark.parametrize("width", [1, 3])
def test_matches_brute_force_on_edge_case_and_long_texts(large_spark, width):
    rng = random.Random(1)
    lines = ["a", "b", "c", "a ", "é", "", " \t", "b\r"]
    texts = ["\n".join(rng.choices(lines, k=rng.randrange(15))) for _ in range(150)]
    long_text = "\n".join(str(i % 60_000) for i in range(100_000))
    texts = dict(enumerate([*EDGE_CASE_TEXTS, *texts, long_text], -5))
    docs = with_conflicting_columns(table(large_spark, DOCUMENT_SCHEMA, texts.items()))
    actual = dict(dedup_lines(docs, width).select("doc_id", "text").collect())
    assert actual == brute_force.deduplicated_lines(texts, width)


def test_null_ids_sort_first_and_duplicate_rows_count_as_one_document(spark):
    docs = [
        (1, "a\nb\nc"),
        (None, "a\nb\nc"),
        (2, "d\ne\nf"),
        (2, "d\ne\nf"),
        (3, None),
    ]
    actual = dedup_lines(table(spark, DOCUMENT_SCHEMA, docs))
    assert to_sorted_tuples(actual.select("doc_id", "text", "n_lines")) == [
        (None, "a\nb\nc", 3),
        (1, "", 3),
        (2, "d\ne\nf", 3),
        (2, "d\ne\nf", 3),
        (3, None, 0),
    ]


def test_deduplicates_passage_across_different_texts_with_same_id(spark):
    docs = table(spark, DOCUMENT_SCHEMA, [(1, "a\nb\nc\nx"), (1, "a\nb\nc\ny")])
    assert to_sorted_tuples(dedup_lines(docs).select("n_removed_lines")) == [(0,), (3,)]


def test_filter_updates_n_chars_drops_emptied_rows_and_preserves_other_columns(spark):
    rows = [
        (1, "a\nb\nc", 99),
        (2, "a\nb\nc\nkept", 10),
        (3, "a\nb\nc\n", 6),
        (4, None),
        (5, ""),
    ]
    docs = with_conflicting_columns(
        table(spark, "doc_id long, text string, n_chars long", rows)
    )
    result = remove_repeated_lines(docs)
    assert result.dtypes == docs.dtypes
    assert to_sorted_tuples(result.select("doc_id", "text", "n_chars", "lines")) == [
        (1, "a\nb\nc", 99, "extra lines"),
        (2, "kept", 4, "extra lines"),
        (4, None, None, "extra lines"),
        (5, "", None, "extra lines"),
    ]


def test_empty_table(spark):
    docs = table(spark, DOCUMENT_SCHEMA, [])
    assert dedup_lines(docs).count() == remove_repeated_lines(docs).count() == 0


def test_plan_has_no_python_udfs_or_window_operators(spark):
    plan = get_physical_plan(dedup_lines(table(spark, DOCUMENT_SCHEMA, [(1, "a")])))
    assert not [
        name for name in ("Python", "Pandas", "MapInArrow", "Window") if name in plan
    ]
