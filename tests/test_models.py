"""Test that models avoid target leakage and seeded jobs are independent of row order and partitioning."""

import random

import pytest
from pyspark.sql import functions as F

from tests.support.awkward import generate_edge_case_tables
from tests.support.sessions import running_jobs
from tests.support.tables import assert_same_rows, to_sorted_tuples, write_table
from turnout.models import audiences, categories, mixture
from turnout.sources.estate import read_table

SEEDED_JOBS = [
    "inject_nulls",
    "inject_label_variants",
    "inject_transfers",
    "inject_seat_shares",
    "sampled_defect_audit",
    "identifier_loss_sensitivity",
    "campaign_control_sample",
]


@pytest.fixture(scope="module")
def histories(spark):
    """Synthetic 20-fixture histories: 25% of holders attend with probability 0.2, the rest with 0.8."""
    rng = random.Random(0)
    probabilities = [0.2 if fan % 4 == 0 else 0.8 for fan in range(800)]
    rows = ["".join(rng.choices("10", [p, 1 - p], k=20)) for p in probabilities]
    return spark.createDataFrame(
        list(enumerate(rows)), "fan_id long, resolved string"
    ).cache()


def test_mixture_model_recovers_both_components(histories):
    scored_rows = mixture.score_drifting_holders(histories, 20).collect()
    assert scored_rows[0][3:] == pytest.approx((0.25, 0.2, 0.8), abs=0.02)
    assert (
        sum((row.p_drifting > 0.5) == (row.fan_id % 4 == 0) for row in scored_rows)
        >= 790
    )


def test_category_prediction_has_no_target_leakage(spark, small_season):
    lines_df = read_table(spark, small_season, "ticket_line")
    is_first = F.col("ticket_line_id") == lines_df.first().ticket_line_id

    def predict_first_line(canonical_category):
        overrides = {
            "category_label": "one-off",
            "price": 0.01,
            "category_canonical": canonical_category,
        }
        updated_columns = {
            name: F.when(is_first, F.lit(value)).otherwise(F.col(name))
            for name, value in overrides.items()
        }
        predictions_df = categories.predict_categories(
            lines_df.withColumns(updated_columns)
        )
        return predictions_df.filter(is_first).first().predicted_category

    assert (
        predict_first_line("Senior")
        == predict_first_line("Unheard of")
        == predict_first_line(None)
        == "Adult"
    )


def test_each_distinct_point_gets_own_cluster_when_fewer_than_k(spark):
    spend_col = (F.col("id") % 3 * 500).alias("cashless_cents")
    constant_cols = [
        F.lit(2).alias("tickets_bought"),
        F.lit(0).alias("fixtures_attended"),
    ]
    features_df = spark.range(30).select(
        F.col("id").alias("fan_id"), spend_col, *constant_cols
    )
    clusters_df = audiences.cluster_fans_by_behaviour(features_df).select(
        "cashless_cents", "cluster_id"
    )
    assert to_sorted_tuples(clusters_df.distinct()) == [(0, 0), (500, 1), (1000, 2)]


def test_clustering_separates_fans_in_same_histogram_bin(spark):
    spend_col = F.lit(
        [0, 10**12, 10**12 + 10**9, 10**12 + 3 * 10**9, 10**6]
    )[F.col("id") % 5]
    constant_cols = [
        F.lit(2).alias("tickets_bought"),
        F.lit(0).alias("fixtures_attended"),
    ]
    features_df = spark.range(5000).select(
        F.col("id").alias("fan_id"), spend_col.alias("cashless_cents"), *constant_cols
    )
    clusters_df = audiences.cluster_fans_by_behaviour(features_df).select(
        "cashless_cents", "cluster_id"
    )
    assert [
        cluster_id for _, cluster_id in to_sorted_tuples(clusters_df.distinct())
    ] == [0, 1, 2, 3, 4]


@pytest.fixture(scope="module")
def two_layouts(spark, awkward_season, tmp_path_factory):
    repartitioned_dir = tmp_path_factory.mktemp("scattered")
    for name, rows in generate_edge_case_tables().items():
        for part in range(3):
            path = repartitioned_dir / f"{name}.parquet" / f"{part}.parquet"
            write_table(path, name, rows[::-1][part::3])
    fewer_partitions_conf = {"spark.sql.shuffle.partitions": "3"}
    with (
        running_jobs(spark, SEEDED_JOBS, awkward_season, {}) as baseline_runs,
        running_jobs(
            spark, SEEDED_JOBS, str(repartitioned_dir), fewer_partitions_conf
        ) as repartitioned_runs,
    ):
        yield baseline_runs, repartitioned_runs


@pytest.mark.parametrize("job", SEEDED_JOBS)
def test_seeded_jobs_are_independent_of_row_order_and_partitioning(two_layouts, job):
    assert_same_rows(*(runs[job].result().rows for runs in two_layouts))
