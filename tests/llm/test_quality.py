import random

import numpy as np
import pyarrow.parquet as pq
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
from turnout.llm import jobs, quality

LOW_QUALITY_TEXT = " ".join(f"{word}$$$" for word in prose(0).split())


def test_metrics_match_brute_force_on_edge_case_and_long_texts(large_spark):
    rng = random.Random(2)
    fragments = ["a ", "a ", "a ", "b ", "a\n", "é\t", "<#> ", "\n"]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(90))) for _ in range(200)]
    long_texts = [prose(1, 100_000), "again " * 100_000, f"{prose(2, 30_000)}\n" * 2]
    texts = dict(enumerate([*EDGE_CASE_TEXTS, *texts, *long_texts, "a " * 8, "a " * 9]))
    docs = with_conflicting_columns(table(large_spark, DOCUMENT_SCHEMA, texts.items()))
    for row in quality.evaluate_documents(docs).collect():
        assert row[1:6] == brute_force.compute_text_metrics(texts.pop(row.doc_id))
        assert row.base_failed == (
            row.n_words < 20 or 100 * row.n_repeat_words > 30 * row.n_words
        )
        assert not (row.base_failed and row.kept)
    assert not texts


def test_text_exactly_at_threshold_passes(spark):
    phrase = prose(3, 9)
    texts = [
        prose(1, 20),
        prose(2, 19),
        *[f"{phrase} {prose(4, n)} {phrase}" for n in (42, 41)],
    ]
    evaluated = quality.evaluate_documents(
        table(spark, DOCUMENT_SCHEMA, enumerate(texts))
    )
    assert to_sorted_tuples(evaluated.select("doc_id", "failed_rules", "kept")) == [
        (0, "", True),
        (1, "too_short", False),
        (2, "", True),
        (3, "repeated_phrases", False),
    ]


def test_rejects_high_failure_rate_host_only_with_enough_documents(large_spark):
    counts_by_host = {"farm": (2, 28), "unlucky": (1, 2), None: (1, 20)}
    counts_by_host |= {f"site{i}": (28 - i % 3, 2 + i % 3) for i in range(20)}
    texts = [
        (text, host)
        for host, (n_good, n_bad) in counts_by_host.items()
        for text in [*map(prose, range(n_good)), *[LOW_QUALITY_TEXT] * n_bad]
    ]
    docs = table(
        large_spark,
        DOCUMENT_SCHEMA,
        [(doc_id, *row) for doc_id, row in enumerate(texts)],
    )
    passing = quality.evaluate_documents(docs).where("failed_rules = ''")
    assert dict(passing.select("host", "kept").collect()) == {
        h: h != "farm" for h in counts_by_host
    }


def test_fit_beta_prior_recovers_true_parameters(spark):
    rng = np.random.default_rng(0)
    doc_counts = rng.integers(1, 200, 4000)
    failure_counts = rng.binomial(doc_counts, rng.beta(2, 8, len(doc_counts)))
    hosts = table(spark, "n_docs long, n_failed long", zip(doc_counts, failure_counts))
    assert quality.fit_beta_prior(hosts) == pytest.approx((2, 8), rel=0.1)


def test_filter_preserves_columns_and_handles_null_and_duplicate_ids(spark):
    good_text = prose(1)
    rows = [
        (None, good_text, "a"),
        (None, LOW_QUALITY_TEXT, "a"),
        (1, good_text, "a"),
        (1, good_text, "a"),
        (1, None, None),
    ]
    docs = with_conflicting_columns(table(spark, DOCUMENT_SCHEMA, rows))
    filtered = quality.filter_by_quality(docs)
    assert filtered.dtypes == docs.dtypes
    assert to_sorted_tuples(filtered.select("doc_id", "text", "kept")) == [
        (doc_id, good_text, "extra kept") for doc_id in (None, 1, 1)
    ]


def test_empty_table(spark):
    assert quality.evaluate_documents(table(spark, DOCUMENT_SCHEMA, [])).count() == 0


def test_job_agrees_with_quality_labels(spark, sample_corpus):
    evaluated = (
        jobs.quality_verdicts(spark, sample_corpus).where("n_words >= 20").toPandas()
    )
    labelled = evaluated.merge(
        pq.read_table(f"{sample_corpus}/labels.parquet").to_pandas()
    )
    assert labelled[labelled.quality == 1].kept.mean() > 0.99
    assert labelled[labelled.quality == 0].kept.mean() < 0.05
