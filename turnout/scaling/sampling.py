"""Exact-size stratified sampling that avoids sorting whole strata."""

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from turnout.functions.draws import random_int64
from turnout.sources.scratch import materialize

_BIN_BITS = 12


def flag_stratified_sample(
    df: DataFrame,
    stratum_col: str,
    keys: Sequence[str],
    rate: float,
    seed: int,
    purpose: str,
) -> DataFrame:
    """Add ``is_drawn``, true for exactly ``rate`` of each stratum's rows, rounded down.

    The rows with the smallest random values are selected. A 4,096-bin histogram of those values
    locates the cutoff bin, where each stratum's quota is reached. Only that bin is shuffled and
    ranked; rows in other bins are flagged without a shuffle. ``df`` is scanned three times,
    ``stratum_col`` must not be null, and ``keys`` must be unique within a stratum.
    """
    binned_df = _add_bin_cutoffs(df, stratum_col, keys, rate, seed, purpose)
    in_cutoff_bin = F.col("_bin") == F.col("_cut")
    other_bins_df = binned_df.filter(~in_cutoff_bin).withColumn(
        "is_drawn", F.col("_bin") < F.col("_cut")
    )
    cutoff_bin_df = binned_df.filter(in_cutoff_bin).withColumn(
        "is_drawn", _is_within_quota(stratum_col, keys)
    )
    return other_bins_df.unionByName(cutoff_bin_df).select(*df.columns, "is_drawn")


def draw_stratified_sample(
    df: DataFrame,
    stratum_col: str,
    keys: Sequence[str],
    rate: float,
    seed: int,
    purpose: str,
) -> DataFrame:
    """Return the rows ``flag_stratified_sample`` selects. Scans twice and shuffles the sample."""
    binned_df = _add_bin_cutoffs(df, stratum_col, keys, rate, seed, purpose)
    is_drawn = (F.col("_bin") < F.col("_cut")) | _is_within_quota(stratum_col, keys)
    candidates_df = binned_df.filter(F.col("_bin") <= F.col("_cut"))
    return (
        candidates_df.withColumn("_is_drawn", is_drawn)
        .filter("_is_drawn")
        .select(*df.columns)
    )


def _is_within_quota(stratum_col: str, keys: Sequence[str]) -> Column:
    bin_window = Window.partitionBy(stratum_col, "_bin").orderBy("_draw", *keys)
    return F.row_number().over(bin_window) <= F.col("_left")


def _add_bin_cutoffs(
    df: DataFrame,
    stratum_col: str,
    keys: Sequence[str],
    rate: float,
    seed: int,
    purpose: str,
) -> DataFrame:
    """Add each row's random value and bin, plus its stratum's cutoff bin and remaining quota."""
    exact_rate = Fraction(str(rate))
    binned_df = df.withColumn(
        "_draw", random_int64(seed, purpose, stratum_col, *keys)
    ).withColumn("_bin", F.shiftright("_draw", 64 - _BIN_BITS))

    stratum_window = Window.partitionBy(stratum_col)
    quota = F.call_function(
        "div",
        F.sum("count").over(stratum_window) * exact_rate.numerator,
        F.lit(exact_rate.denominator),
    )
    preceding_count = F.sum("count").over(stratum_window.orderBy("_bin")) - F.col(
        "count"
    )
    cutoffs_df = materialize(
        binned_df.groupBy(stratum_col, "_bin")
        .count()
        .withColumn("_left", quota - preceding_count)
        .filter(F.col("_left") >= 0)
        .groupBy(stratum_col)
        .agg(F.max("_bin").alias("_cut"), F.min("_left").alias("_left"))
    )
    return binned_df.join(cutoffs_df, stratum_col)
