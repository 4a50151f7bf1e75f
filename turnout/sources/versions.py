"""Atomic publishing of versioned output.

Each write goes to a new directory and is then committed with an empty marker file. An interrupted
job leaves only an uncommitted directory, which readers ignore. Nothing is overwritten, so readers
of the previous version are unaffected.

Each version lists the earlier versions it depends on, and markers are stored in nested directories.
Resolving the current state therefore takes a fixed number of small listings, regardless of how many
versions exist.
"""

import uuid
from collections import defaultdict
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from turnout.concurrency import concurrently
from turnout.sources import files
from turnout.sources.estate import get_table_path
from turnout.sources.layout import write_partitioned

# If set, a directory written by this application is deleted once it has been superseded for this
# many further versions. Directories from other runs are never deleted.
RETENTION_CONFIG_KEY = "spark.turnout.keepSupersededVersions"

_DEPENDENCY_MARKER = "_builds_on"
_GROUP_SIZE = 256

# Per root, maps each directory written under retention to the last sequence number that used it.
_last_used: dict[str, dict[str, int]] = defaultdict(dict)


class Version(NamedTuple):
    """Metadata for one published write.

    ``sequence`` increments with every publish. ``number`` is assigned by the writer, such as a
    batch id, and ``tier`` is the compaction level (how many times the rows have been merged).
    """

    sequence: int
    number: int
    tier: int
    folder: str


class VersionedDirectory:
    """A directory of numbered versions. Supports one writer at a time."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def newest_first(self) -> Iterator[Version]:
        """Iterate over all published versions, newest first, listing older ones lazily."""
        return self._marked_under(f"{self.root}/_published")

    def current(self) -> list[Version]:
        """Return the latest version's dependencies, oldest first, followed by that version."""
        if (latest := next(self.newest_first(), None)) is None:
            return []
        names = (
            files.read_bytes(self.spark, f"{latest.folder}/{_DEPENDENCY_MARKER}")
            .decode()
            .split()
        )
        return [*map(self._version, names), latest]

    def next_number(self) -> int:
        """Return the next version number, or 0 if nothing has been published."""
        return next((version.number + 1 for version in self.newest_first()), 0)

    @contextmanager
    def publishing(
        self, number: int, dependencies: Sequence[Version] = (), tier: int = 0
    ) -> Iterator[str]:
        """Yield a new output directory and publish it if the block exits without an error.

        The new version supersedes every version not listed in ``dependencies``.
        """
        sequence = next((version.sequence + 1 for version in self.newest_first()), 0)
        name = f"{sequence:010d}-{number}-{tier}-{uuid.uuid4().hex[:12]}"
        version_dir = f"{self.root}/{name}"
        yield version_dir
        dependency_names = [
            version.folder.rpartition("/")[2] for version in dependencies
        ]
        files.write_bytes(
            self.spark,
            f"{version_dir}/{_DEPENDENCY_MARKER}",
            "\n".join(dependency_names).encode(),
        )
        outer, inner = divmod(sequence // _GROUP_SIZE, _GROUP_SIZE)
        files.write_bytes(
            self.spark, f"{self.root}/_published/{outer:05d}/{inner:03d}/{name}", b""
        )
        self._apply_retention(sequence, version_dir, dependencies)

    def _apply_retention(
        self, sequence: int, version_dir: str, dependencies: Sequence[Version]
    ) -> None:
        if (retention := self.spark.conf.get(RETENTION_CONFIG_KEY, None)) is None:
            return
        owned_dirs = _last_used[self.root]
        owned_dirs[version_dir] = sequence
        owned_dirs.update(
            {
                version.folder: sequence
                for version in dependencies
                if version.folder in owned_dirs
            }
        )
        min_sequence = sequence - max(int(retention), 0)
        for expired_dir in [
            path for path, last_used in owned_dirs.items() if last_used < min_sequence
        ]:
            files.remove_owned_directory(self.spark, expired_dir)
            del owned_dirs[expired_dir]

    def _marked_under(self, group: str) -> Iterator[Version]:
        for name in reversed(files.child_names(self.spark, group)):
            if name.isdigit():
                yield from self._marked_under(f"{group}/{name}")
            else:
                yield self._version(name)

    def _version(self, name: str) -> Version:
        return Version(*map(int, name.split("-")[:3]), f"{self.root}/{name}")


def publish_tables(
    spark: SparkSession, root: str, tables: Mapping[str, DataFrame]
) -> str:
    """Atomically replace the tables under ``root`` and return the new version's directory."""
    versioned_dir = VersionedDirectory(spark, root)
    with versioned_dir.publishing(versioned_dir.next_number()) as output_dir:
        paths = {name: get_table_path(output_dir, name) for name in tables}
        concurrently(
            spark, lambda name: write_partitioned(tables[name], paths[name]), tables
        )
    return output_dir


def get_published_dir(spark: SparkSession, root: str) -> str:
    """Return the directory of the latest version published under ``root``."""
    for latest in VersionedDirectory(spark, root).newest_first():
        return latest.folder
    raise FileNotFoundError(f"Nothing has been published at {root}")


def publish_and_read(
    spark: SparkSession, root: str, tables: Mapping[str, DataFrame]
) -> dict[str, DataFrame]:
    """Publish the tables and read them back, keyed by the same names."""
    published_dir = publish_tables(spark, root, tables)
    return {
        name: spark.read.schema(df.schema).parquet(get_table_path(published_dir, name))
        for name, df in tables.items()
    }
