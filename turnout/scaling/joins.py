"""An equi-join that salts hot and null keys."""

from collections.abc import Sequence
from functools import reduce
from operator import or_
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from turnout.scaling.hot_keys import (
    NO_HOT_KEYS,
    HotKeys,
    find_hot_keys_from_counts,
    find_hot_keys,
)

_NULL_SALT_BUCKETS = 1 << 20


def balanced_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: Literal["inner", "left", "left_semi"] = "left",
    *,
    hot: HotKeys | None = None,
    fans_out: bool = False,
    row_id: Sequence[str] = (),
    right_row_id: Sequence[str] = (),
) -> DataFrame:
    """Return the rows of ``left.join(right, keys, how)``, salting the join keys to avoid skew.

    The rows of a hot key are spread across salt buckets, and the other side's rows for that key
    are replicated once per bucket. Left rows with a null key match nothing but must be kept in a
    left join, so they are spread across all partitions. Salts are hashes rather than random
    numbers, so task retries are deterministic. Keys that are not detected as hot are left to
    Spark's adaptive skew join handling.

    ``hot`` gives the hot keys of ``left``; if omitted, they are detected by sampling. Pass
    ``NO_HOT_KEYS`` for data that is already aggregated. Set ``fans_out`` if ``right`` can have
    any number of rows per key, so that it is sampled and salted as well.

    ``row_id`` and ``right_row_id`` name columns that identify a row within a key. Without them
    the salt is derived from all columns and the partition ID, which also spreads exact duplicates
    but prevents filter and projection pushdown through the join.
    """
    right = right.filter(~_any_null(keys))
    left_hot = find_hot_keys(left, keys) if hot is None else hot
    right_hot = (
        find_hot_keys(right, keys) if fans_out and how != "left_semi" else NO_HOT_KEYS
    )

    salt_cols = []
    if left_hot or how == "left":
        salt_cols.append("_left_salt")
        left = _add_salt(left, keys, left_hot, "_left_salt", row_id)
        right = _replicate_with_salt(right, left_hot, "_left_salt")
    if not right_hot:
        return left.join(right, [*keys, *salt_cols], how).drop(*salt_cols)

    salt_cols.append("_right_salt")
    left = _replicate_with_salt(left, right_hot, "_right_salt")
    right = _add_salt(right, keys, right_hot, "_right_salt", right_row_id)
    # A right-side hot key always has matches, so an unmatched replica just hit an empty bucket.
    joined_df = left.join(
        right.withColumn("_matched", F.lit(True)), [*keys, *salt_cols], how
    )
    return joined_df.filter(F.col("_matched") | ~right_hot.test).drop(
        *salt_cols, "_matched"
    )


def join_group_results(
    df: DataFrame,
    aggregates_df: DataFrame,
    keys: Sequence[str],
    size: str | None = None,
) -> DataFrame:
    """Join rows to their group's aggregates with a null-safe inner ``balanced_join``.

    ``size`` names a materialized column of per-group row counts, which avoids sampling ``df``.
    """
    left = df.withColumn("_group", F.struct(*keys))
    right = aggregates_df.withColumn("_group", F.struct(*keys)).drop(*keys)
    hot = (
        find_hot_keys_from_counts(right.withColumn("count", F.col(size)), ["_group"])
        if size
        else None
    )
    return balanced_join(left, right, ["_group"], "inner", hot=hot).drop("_group")


def _any_null(keys: Sequence[str]) -> Column:
    return reduce(or_, [F.col(key).isNull() for key in keys])


def _add_salt(
    df: DataFrame,
    keys: Sequence[str],
    hot: HotKeys,
    salt_col: str,
    row_id: Sequence[str],
) -> DataFrame:
    needs_salt = _any_null(keys)
    num_buckets = F.lit(_NULL_SALT_BUCKETS)
    hash_cols = row_id or df.columns
    if hot:
        needs_salt, num_buckets = needs_salt | hot.test, F.when(
            needs_salt, num_buckets
        ).otherwise(hot.ways)
        # The partition ID separates exact duplicates and, unlike row order, is stable on retry.
        hash_cols = row_id or [*hash_cols, F.spark_partition_id()]
    return df.withColumn(
        salt_col,
        F.when(needs_salt, F.pmod(F.hash(*hash_cols), num_buckets)).otherwise(0),
    )


def _replicate_with_salt(df: DataFrame, hot: HotKeys, salt_col: str) -> DataFrame:
    max_salt = F.when(hot.test, hot.ways - 1).otherwise(0) if hot else F.lit(0)
    return df.withColumn(salt_col, F.explode(F.sequence(F.lit(0), max_salt)))
