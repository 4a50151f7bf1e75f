"""Approximate aggregations. Each task builds a fixed-size sketch; only sketches are shuffled."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from turnout.frames import explode_records, union_all
from turnout.functions.measures import sum_or_zero
from turnout.operators.catalogue import LAPSE_WINDOW
from turnout.operators.resolution import BARCODE_KEY
from turnout.operators.spend import is_purchase
from turnout.sources.scratch import materialize

_MERGE_GROUPS = 512

# 2^14 HyperLogLog registers give distinct counts a standard error of 0.8%.
_HLL_PRECISION = 14
# The rank error of a quantile is at most a group's row count divided by this value.
_QUANTILE_ACCURACY = 2000
_QUANTILES = {"p50_cents": 0.5, "p90_cents": 0.9, "p99_cents": 0.99}

# A barcode is frequent if it appears in at least 1 / FREQUENT_ONE_IN of the scans.
FREQUENT_ONE_IN = 1000
# This many counters per frequent barcode keeps the count error under a quarter of the threshold.
_COUNTERS_PER_ITEM = 16


def estimate_rolling_reach(
    visits: DataFrame, fixtures: DataFrame, window_size: int = LAPSE_WINDOW
) -> DataFrame:
    """Estimate distinct fans per fixture, over its trailing window, and for the season to date."""
    sketches = visits.groupBy("product_id").agg(
        _distinct_sketch("fan_id").alias("fans")
    )
    # An unpartitioned window is safe here because there is only one sketch per fixture.
    fixture_window = Window.orderBy("fixture_number")

    def estimate_fans_since(frame_start: int) -> Column:
        return _estimate_distinct_count(
            F.hll_union_agg("fans").over(fixture_window.rowsBetween(frame_start, 0))
        )

    return fixtures.join(sketches, "product_id", "left").select(
        "product_id",
        "fixture_number",
        _estimate_distinct_count(F.col("fans")).alias("fixture_fans"),
        estimate_fans_since(1 - window_size).alias("window_fans"),
        estimate_fans_since(Window.unboundedPreceding).alias("season_fans"),
    )


def estimate_spend_quantiles(cashless: DataFrame) -> DataFrame:
    """Estimate p50, p90 and p99 purchase values per product, with and without an order reference."""
    quantiles = F.percentile_approx(
        "value_cents", list(_QUANTILES.values()), _QUANTILE_ACCURACY
    )
    return (
        cashless.filter(is_purchase())
        .groupBy("product_id", F.isnotnull("order_reference").alias("has_reference"))
        .agg(
            F.count("*").alias("purchases"),
            *[quantiles[i].alias(name) for i, name in enumerate(_QUANTILES)],
        )
    )


def find_frequent_identifiers(
    scans: DataFrame, lines: DataFrame, one_in: int = FREQUENT_ONE_IN
) -> DataFrame:
    """Find barcodes that appear in at least ``1 / one_in`` of the scans that have a barcode.

    ``is_known`` flags barcodes that match a ticket line. The error of the frequent-items sketch is
    under a quarter of the threshold, so filtering at 75% of the threshold gives no false negatives
    and no false positives below 50% of it.
    """
    top_k = F.lit(2 * one_in)
    num_counters = F.lit(_COUNTERS_PER_ITEM * one_in)
    partial_sketch = F.call_function(
        "approx_top_k_accumulate", F.col("ticket_identifier"), num_counters
    )
    merged_sketch = F.call_function(
        "approx_top_k_combine", F.col("sketch"), num_counters
    )
    frequent_barcodes = materialize(
        scans.filter(F.isnotnull("ticket_identifier"))
        .groupBy(_merge_group_id())
        .agg(F.count("*").alias("identified"), partial_sketch.alias("sketch"))
        .groupBy(F.lit("all"))
        .agg(F.sum("identified").alias("identified"), merged_sketch.alias("sketch"))
        .withColumn(
            "leaders", F.call_function("approx_top_k_estimate", F.col("sketch"), top_k)
        )
        .select(
            "identified",
            F.inline("leaders").alias("ticket_identifier", "estimated_scans"),
        )
        .filter(F.col("estimated_scans") * one_in >= F.col("identified") * 0.75)
        .drop("identified")
    )
    # The sketch returns at most ``top_k`` barcodes, which bounds the broadcast size.
    known_barcodes = (
        lines.select(*BARCODE_KEY)
        .join(F.broadcast(frequent_barcodes), BARCODE_KEY, "semi")
        .distinct()
    )
    return frequent_barcodes.join(
        known_barcodes.withColumn("is_known", F.lit(True)), BARCODE_KEY, "left"
    ).fillna(False)


def profile_columns(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Compute row, null and approximate distinct counts per column, in one pass over each table."""

    def build_column_stats(table_name: str, column: str):
        return {
            "table_name": table_name,
            "column_name": column,
            "row_count": sum_or_zero("rows"),
            "null_count": sum_or_zero("rows") - sum_or_zero(f"filled_{column}"),
            "distinct_estimate": _estimate_distinct_count(
                F.hll_union_agg(f"sketch_{column}")
            ),
        }

    def profile_table(table_name: str, df: DataFrame) -> DataFrame:
        # Hash the values first, because the HLL sketch rejects doubles and skips empty strings.
        hashes = {
            name: F.when(F.isnotnull(name), F.xxhash64(name)) for name in df.columns
        }
        return (
            df.select(explode_records([hashes]))
            .groupBy(_merge_group_id())
            .agg(
                F.count("*").alias("rows"),
                *[F.count(name).alias(f"filled_{name}") for name in df.columns],
                *[
                    _distinct_sketch(name).alias(f"sketch_{name}")
                    for name in df.columns
                ],
            )
            .agg(
                explode_records(
                    build_column_stats(table_name, column) for column in df.columns
                )
            )
        )

    return union_all(profile_table(table_name, df) for table_name, df in tables.items())


def _merge_group_id() -> Column:
    """Bucket partitions for a two-stage merge, so that no single task merges all the sketches."""
    return (F.spark_partition_id() % _MERGE_GROUPS).alias("merge_group")


def _distinct_sketch(column: str) -> Column:
    return F.hll_sketch_agg(column, _HLL_PRECISION)


def _estimate_distinct_count(sketch: Column) -> Column:
    return F.coalesce(F.hll_sketch_estimate(sketch), F.lit(0))
