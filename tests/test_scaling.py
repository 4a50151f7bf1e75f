"""Test that the skew-handling utilities return correct results and spread hot keys across partitions."""

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from tests.support.tables import assert_same_rows, to_sorted_tuples
from turnout.scaling.hot_keys import find_hot_keys_from_counts, find_hot_keys
from turnout.scaling.joins import join_group_results, balanced_join
from turnout.scaling.sampling import draw_stratified_sample, flag_stratified_sample


def make_skewed_df(spark, num_rows, hot_key, name="id"):
    """Build a DataFrame where a third of rows have the hot key, a few a null key, and the rest paired keys."""
    row_id = F.col("id")
    key = F.when(row_id % 3 == 0, F.lit(hot_key)).when(
        row_id % 50 != 1, F.floor(row_id / 3)
    )
    return spark.range(num_rows).select(
        row_id.alias(name), key.cast("long").alias("key")
    )


def max_partition_fraction(df):
    partition_sizes = [
        row["count"] for row in df.groupBy(F.spark_partition_id()).count().collect()
    ]
    return max(partition_sizes) / sum(partition_sizes)


def test_only_keys_over_the_threshold_are_hot(spark, large_spark):
    df = make_skewed_df(large_spark, 300, hot_key=7)
    assert to_sorted_tuples(
        df.filter(find_hot_keys(df, ["key"]).test).select("key").distinct()
    ) == [(7,)]
    assert not find_hot_keys(make_skewed_df(spark, 300, hot_key=7), ["key"])


def test_finds_hot_keys_from_counts_without_sampling(spark, large_spark):
    df = make_skewed_df(large_spark, 300, hot_key=7)
    hot_keys = find_hot_keys_from_counts(df.groupBy("key").count(), ["key"])
    assert to_sorted_tuples(df.filter(hot_keys.test).select("key").distinct()) == [(7,)]
    assert hot_keys.ways == find_hot_keys(df, ["key"]).ways
    assert not find_hot_keys_from_counts(
        make_skewed_df(spark, 300, hot_key=7).groupBy("key").count(), ["key"]
    )


def test_detects_hot_timestamp_key_in_any_session_time_zone(large_spark):
    df = large_spark.range(100).selectExpr(
        "TIMESTAMP_NTZ '2024-03-31 02:30:00' AS moment"
    )
    assert df.filter(find_hot_keys(df, ["moment"]).test).count() == 100


def test_sampling_detects_hot_key_in_large_table(spark):
    df = make_skewed_df(spark, 3_000_000, hot_key=7)
    hot_keys = find_hot_keys(df, ["key"])
    assert to_sorted_tuples(df.filter(hot_keys.test).select("key").distinct()) == [(7,)]
    assert hot_keys.ways > 4


@pytest.mark.parametrize("how", ["inner", "left", "left_semi"])
@pytest.mark.parametrize(
    "left_key, right_key", [(7, 7), (7, 8), (None, None), (999, 998)]
)
def test_balanced_join_matches_standard_join(large_spark, how, left_key, right_key):
    left_df = make_skewed_df(large_spark, 240, left_key)
    right_df = make_skewed_df(large_spark, 60, right_key, name="other")
    joined_df = balanced_join(left_df, right_df, ["key"], how, fans_out=True)
    assert_same_rows(joined_df, left_df.join(right_df, "key", how))


@pytest.mark.parametrize("hot_key", [7, None])
def test_balanced_join_spreads_hot_left_key_across_partitions(large_spark, hot_key):
    lookup_df = large_spark.range(50).select(
        F.col("id").alias("key"), F.col("id").alias("other")
    )
    joined_df = balanced_join(
        make_skewed_df(large_spark, 6000, hot_key), lookup_df, ["key"]
    )
    assert max_partition_fraction(joined_df) < 0.25


def test_balanced_join_spreads_hot_right_key_across_partitions(large_spark):
    left_df = large_spark.range(2000).toDF("key")
    joined_df = balanced_join(
        left_df, make_skewed_df(large_spark, 6000, 7), ["key"], fans_out=True
    )
    assert max_partition_fraction(joined_df) < 0.25


def test_balanced_join_spreads_duplicate_rows_across_partitions(large_spark):
    duplicates_df = large_spark.range(6000, numPartitions=60).select(
        (F.col("id") * 0).alias("key")
    )
    joined_df = balanced_join(duplicates_df, large_spark.range(50).toDF("key"), ["key"])
    assert max_partition_fraction(joined_df) < 0.4


def test_join_group_results_is_null_safe(large_spark):
    df = make_skewed_df(large_spark, 90, hot_key=None)
    joined_df = join_group_results(df, df.groupBy("key").count(), ["key"])
    group_size = F.count("*").over(Window.partitionBy("key"))
    assert_same_rows(joined_df, df.withColumn("count", group_size))


@pytest.mark.parametrize(
    "rate, expected", [(0.29, [0, 29, 8670]), (1.0, [3, 100, 29_897])]
)
def test_stratified_sample_has_exact_size_per_stratum(spark, rate, expected):
    stratum = F.when(F.col("id") < 3, 0).when(F.col("id") < 103, 1).otherwise(2)
    df = spark.range(30_000).withColumn("stratum", stratum)
    flagged_df = flag_stratified_sample(df, "stratum", ["id"], rate, 1, "test")
    counts_df = flagged_df.groupBy("stratum").agg(F.count("*"), F.count_if("is_drawn"))
    assert to_sorted_tuples(counts_df) == list(
        zip(range(3), [3, 100, 29_897], expected)
    )


def test_stratified_sample_depends_on_seed_but_not_partitioning(spark):
    def collect_sample(df, seed):
        flagged_df = flag_stratified_sample(df, "stratum", ["id"], 0.1, seed, "test")
        return to_sorted_tuples(flagged_df.filter("is_drawn"))

    df = spark.range(2000).withColumn("stratum", F.col("id") % 2)
    assert (
        collect_sample(df.repartition(7), 1)
        == collect_sample(df, 1)
        != collect_sample(df, 2)
    )


@pytest.mark.parametrize("rate", [0, 0.05, 1])
def test_stratified_sample_matches_flagged_rows(spark, rate):
    df = spark.range(30_000).withColumn("stratum", F.col("id") < 103)
    flagged_df = flag_stratified_sample(df, "stratum", ["id"], rate, 1, "test")
    sample_df = draw_stratified_sample(df, "stratum", ["id"], rate, 1, "test")
    assert to_sorted_tuples(sample_df) == to_sorted_tuples(
        flagged_df.filter("is_drawn").drop("is_drawn")
    )
