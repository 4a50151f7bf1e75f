"""Versioned Parquet tables that support incremental appends and upserts.

A write stores only the batch's own rows, and small versions are compacted periodically so that
readers open few directories. Writers that may replay a batch, such as a restarted stream, pass an
increasing ``version`` for idempotency: a version that is already published is skipped.
"""

from collections.abc import Sequence
from itertools import islice

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, LongType, StructField, StructType

from turnout.frames import latest_per_key, null_safe_anti_join
from turnout.sources.scratch import materialize
from turnout.sources.versions import Version, VersionedDirectory

_CHANGE_FIELDS = [
    StructField("_removed", BooleanType()),
    StructField("_version", LongType()),
]

# Rewrite the snapshot once the change rows reach this fraction of its row count.
_REWRITE_THRESHOLD_RATIO = 0.25


class StoredTable:
    """Base class for a versioned table with a root directory and a declared schema."""

    def __init__(self, spark: SparkSession, root: str, schema: StructType | str):
        self.spark = spark
        self.versions = VersionedDirectory(spark, root)
        self.schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema

    def exists(self) -> bool:
        """Return whether any version has been written."""
        return self.versions.next_number() > 0

    def _number(self, version: int | None) -> int:
        return self.versions.next_number() if version is None else version

    def _typed(self, df: DataFrame) -> DataFrame:
        return df.select(
            *[F.col(field.name).cast(field.dataType) for field in self.schema]
        )

    def _write(
        self, df: DataFrame, version_number: int, base_versions: Sequence[Version] = ()
    ) -> None:
        if version_number >= self.versions.next_number():
            with self.versions.publishing(version_number, base_versions) as folder:
                df.write.parquet(folder)

    def _scan(self, versions: Sequence[Version], schema: StructType) -> DataFrame:
        return self.spark.read.schema(schema).parquet(
            *[version.folder for version in versions]
        )


class AppendOnlyTable(StoredTable):
    """An append-only table with tiered compaction.

    Whenever ``fan_in`` versions share a tier, they are compacted into one version of the next tier,
    sorted by ``cluster_by`` to enable data skipping on those columns. Both the number of
    directories to read and write amplification grow logarithmically with the number of batches.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        schema: StructType | str,
        cluster_by: Sequence[str] = (),
        fan_in: int = 8,
    ):
        super().__init__(spark, root, schema)
        self.cluster_by = list(cluster_by)
        self.fan_in = fan_in

    def append(self, df: DataFrame, version: int | None = None) -> DataFrame:
        """Append a batch and return it as read back from storage."""
        version_number = self._number(version)
        if version_number >= self.versions.next_number():
            self._write(self._typed(df), version_number, self._merge_full_tiers())
        batch_versions = (
            v
            for v in self.versions.newest_first()
            if (v.number, v.tier) == (version_number, 0)
        )
        return self._scan(list(islice(batch_versions, 1)), self.schema)

    def read(self) -> DataFrame:
        """Return all rows appended so far."""
        return self._scan(self.versions.current(), self.schema)

    def _merge_full_tiers(self) -> list[Version]:
        """Compact until no tier is full, then return the current versions."""
        while True:
            current_versions = self.versions.current()
            older = current_versions[: -self.fan_in]
            newest = current_versions[-self.fan_in :]
            if len(newest) < self.fan_in or newest[0].tier != newest[-1].tier:
                return current_versions
            compacted_df = self._scan(newest, self.schema).hint(
                "rebalance", *self.cluster_by
            )
            if self.cluster_by:
                compacted_df = compacted_df.sortWithinPartitions(*self.cluster_by)
            with self.versions.publishing(
                newest[-1].number, older, newest[-1].tier + 1
            ) as folder:
                compacted_df.write.parquet(folder)


class UpsertTable(StoredTable):
    """A merge-on-read table with one row per key and last-write-wins semantics. Keys may be null.

    Reads apply the changes to the latest snapshot. The changes are compacted every
    ``compact_after`` batches, and merged into a new snapshot once they are large relative to it.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        schema: StructType | str,
        key: Sequence[str],
        compact_after: int = 64,
    ):
        super().__init__(spark, root, schema)
        self.key = list(key)
        self.compact_after = compact_after

    def replace(self, df: DataFrame, version: int | None = None) -> None:
        """Overwrite the table with ``df``."""
        self._write(self._typed(df), self._number(version))

    def seed(self, df: DataFrame) -> None:
        """Initialize the table with ``df``, unless it already exists."""
        self.replace(df, version=0)

    def upsert(
        self,
        df: DataFrame,
        version: int | None = None,
        removed: DataFrame | None = None,
    ) -> None:
        """Upsert ``df`` and delete the keys in ``removed``. Each key may appear at most once."""
        version_number = self._number(version)
        current_versions = self.versions.current()
        if not current_versions:
            self.replace(df, version_number)
            return
        changes_df = self._typed(df).withColumn("_removed", F.lit(False))
        if removed is not None:
            tombstones_df = removed.select(*self.key, F.lit(True).alias("_removed"))
            changes_df = changes_df.unionByName(tombstones_df, allowMissingColumns=True)
        changes_df = changes_df.withColumn(
            "_version", F.lit(version_number).cast("long")
        )
        if len(current_versions) <= self.compact_after:
            self._write(changes_df, version_number, current_versions)
            return

        snapshot_df, prior_changes_df = self._layers(current_versions)
        compacted_df = latest_per_key(
            prior_changes_df.unionByName(changes_df), self.key, ["_version"]
        )
        if prior_changes_df.count() < _REWRITE_THRESHOLD_RATIO * snapshot_df.count():
            self._write(compacted_df, version_number, current_versions[:1])
        else:
            self.replace(self._overlay(snapshot_df, compacted_df), version_number)

    def upsert_newer(
        self, df: DataFrame, order_by: Sequence[str], version: int | None = None
    ) -> None:
        """Upsert each key's latest row by ``order_by``, unless the stored row is at least as new.

        Keys must not be null here. Stored rows with a null in the first ``order_by`` column are
        treated as oldest. The result is the same however rows are batched, ordered or replayed.
        """
        latest_df = materialize(latest_per_key(df, self.key, order_by))
        incoming_df = latest_df.select(*self.key, F.struct(*order_by).alias("_offered"))
        # An inner join lets Spark broadcast a small batch instead of shuffling the stored rows.
        stale_df = (
            self.read()
            .filter(F.isnotnull(order_by[0]))
            .join(incoming_df, self.key)
            .filter(F.struct(*order_by) >= F.col("_offered"))
        )
        self.upsert(
            latest_df.join(stale_df.select(*self.key), self.key, "anti"), version
        )

    def read(self) -> DataFrame:
        """Return the current row for each key."""
        versions = self.versions.current()
        if len(versions) <= 1:
            return self._scan(versions, self.schema)
        snapshot_df, changes_df = self._layers(versions)
        if len(versions) > 2:
            changes_df = latest_per_key(changes_df, self.key, ["_version"])
        return self._overlay(snapshot_df, changes_df)

    def _layers(self, versions: Sequence[Version]) -> tuple[DataFrame, DataFrame]:
        change_schema = StructType([*self.schema, *_CHANGE_FIELDS])
        return self._scan(versions[:1], self.schema), self._scan(
            versions[1:], change_schema
        )

    def _overlay(self, snapshot_df: DataFrame, changes_df: DataFrame) -> DataFrame:
        upserts_df = changes_df.filter(~F.col("_removed")).select(*self.schema.names)
        return null_safe_anti_join(snapshot_df, changes_df, self.key).unionByName(
            upserts_df
        )
