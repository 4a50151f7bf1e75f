"""Detection of hot keys, which have more rows than one task should process.

They are common in club data, e.g. the stewards' pass, the walk-up account or a derby fixture.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from turnout.sources.files import get_input_size_bytes

HOT_KEY_ROWS_SETTING = "spark.turnout.hotKeyRows"
DEFAULT_HOT_KEY_ROWS = 250_000

# Expected number of sampled rows for a key at the threshold.
_SAMPLES_PER_THRESHOLD = 16
# Limits on the keys collected to the driver and on the replication factor of a row.
_MAX_HOT_KEYS = 1024
_MAX_SALT_BUCKETS = 16_384
# Skip sampling when the input size in bytes is below this value times the row threshold.
_SMALL_BYTES_PER_ROW = 24
_SMALL_FILE_COUNT = 64


@dataclass(frozen=True)
class HotKeys:
    """A predicate matching hot-key rows (``test``) and the salt bucket count per key (``ways``).

    This only affects partitioning. Results are the same whichever keys are treated as hot.
    ``has_more`` means the key limit was reached, so the predicate covers only the most frequent.
    """

    test: Column | None = None
    ways: int = 1
    has_more: bool = False

    def __bool__(self) -> bool:
        return self.test is not None

    def carried_to(self, mapping_df: DataFrame, keys: Sequence[str]) -> "HotKeys":
        """Return the values of ``keys`` that become hot after a join with ``mapping_df``."""
        if not self:
            return self
        key_hash = _key_hash(mapping_df, keys)
        mapped_keys_df = (
            mapping_df.filter(self.test).select(key_hash.alias("_key")).distinct()
        )
        return _build_hot_keys(
            key_hash, mapped_keys_df.limit(_MAX_HOT_KEYS).collect(), self.ways
        )


NO_HOT_KEYS = HotKeys()


def find_hot_keys(df: DataFrame, keys: Sequence[str]) -> HotKeys:
    """Find the keys with more rows than ``spark.turnout.hotKeyRows``, estimated from a sample.

    This scans the key columns once, so pass materialized data rather than an expensive plan.
    """
    if is_small(df):
        return NO_HOT_KEYS
    threshold = _get_hot_key_threshold(df)
    fraction = min(1.0, _SAMPLES_PER_THRESHOLD / threshold)
    key_hash = _key_hash(df, keys)
    top_keys = (
        df.select(*keys)
        .sample(fraction=fraction, seed=0)
        .groupBy(key_hash.alias("_key"))
        .agg((F.count("*") / (fraction * threshold)).alias("_shares"))
        .filter(F.col("_shares") > 1)
        .orderBy(F.desc("_shares"))
        .limit(_MAX_HOT_KEYS)
        .collect()
    )
    # Use four buckets per multiple of the threshold, as several may hash to the same partition.
    num_buckets = math.ceil(4 * max((row["_shares"] for row in top_keys), default=0))
    return _build_hot_keys(key_hash, top_keys, min(num_buckets, _MAX_SALT_BUCKETS))


def find_hot_keys_from_counts(counts_df: DataFrame, keys: Sequence[str]) -> HotKeys:
    """Find hot keys from a precomputed per-key ``count`` column, without sampling."""
    key_hash = _key_hash(counts_df, keys)
    threshold = _get_hot_key_threshold(counts_df)
    hot_df = counts_df.filter(F.col("count") > threshold).select(
        key_hash.alias("_key"), "count"
    )
    top_keys = hot_df.orderBy(F.desc("count")).take(_MAX_HOT_KEYS)
    num_buckets = math.ceil(
        4 * max((row["count"] for row in top_keys), default=0) / threshold
    )
    return _build_hot_keys(key_hash, top_keys, min(num_buckets, _MAX_SALT_BUCKETS))


def is_small(df: DataFrame) -> bool:
    """Return whether the DataFrame's input files are small enough for a single task."""
    size_bytes = get_input_size_bytes(df, _SMALL_FILE_COUNT)
    return (
        size_bytes is not None
        and size_bytes < _get_hot_key_threshold(df) * _SMALL_BYTES_PER_ROW
    )


def _get_hot_key_threshold(df: DataFrame) -> int:
    return int(
        df.sparkSession.conf.get(HOT_KEY_ROWS_SETTING, str(DEFAULT_HOT_KEY_ROWS))
    )


def _key_hash(df: DataFrame, keys: Sequence[str]) -> Column:
    """Hash the key columns. Unlike a timestamp, a hash round-trips through Python unchanged.

    The cast makes both sides of a join hash the same even if one has wider or narrower types.
    """
    fields = df.select(*keys).schema
    return F.xxhash64(*[F.col(field.name).try_cast(field.dataType) for field in fields])


def _build_hot_keys(key_hash: Column, rows: Sequence[Row], num_buckets: int) -> HotKeys:
    if not rows:
        return NO_HOT_KEYS
    return HotKeys(
        key_hash.isin([row["_key"] for row in rows]),
        num_buckets,
        len(rows) == _MAX_HOT_KEYS,
    )
