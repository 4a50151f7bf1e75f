"""Sharded output for formats that Spark has no writer for: one file per task, plus a manifest.

Each task attempt writes to a unique temporary file and renames it on completion, so a retry fully
replaces the output of a lost executor. Spark commits the manifest only after every task has
succeeded, and readers use only the files it lists.
"""

import posixpath
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from turnout.sources.files import get_qualified_uri

_MANIFEST_DIR = "manifest"


def unique_file_pattern(stem: str, suffix: str) -> str:
    """Return a file name template that takes a partition id and is unique to this run."""
    return f"{stem}-{{:06}}-{uuid.uuid4().hex[:12]}{suffix}"


@contextmanager
def creating(uri: str) -> Iterator[pa.NativeFile]:
    """Yield an output stream to a temporary file that is moved to ``uri`` if the block succeeds."""
    filesystem, path = fs.FileSystem.from_uri(uri)
    directory, filename = posixpath.split(path)
    filesystem.create_dir(directory)
    temp_path = f"{directory}/.{filename}.{uuid.uuid4().hex}.partial"
    with filesystem.open_output_stream(
        temp_path, compression=None, buffer_size=1 << 20
    ) as stream:
        yield stream
    filesystem.move(temp_path, path)


def open_file(uri: str, mapped: bool = False) -> pa.NativeFile:
    """Open a file for random access, memory-mapping it if it is local and ``mapped`` is set."""
    filesystem, path = fs.FileSystem.from_uri(uri)
    if mapped and isinstance(filesystem, fs.LocalFileSystem):
        return pa.memory_map(path)
    return filesystem.open_input_file(path)


def commit_manifest(entries: DataFrame, directory: str) -> DataFrame:
    """Run the write tasks behind ``entries`` (one row per ``file``) and return the manifest.

    Fails before writing any file if the directory already has a manifest.
    """
    entries.write.mode("errorifexists").parquet(f"{directory}/{_MANIFEST_DIR}")
    return read_manifest(entries.sparkSession, directory)


def read_manifest(spark: SparkSession, directory: str) -> DataFrame:
    """Return one row per file in the directory, with its ``uri`` and its writer's metadata."""
    manifest = spark.read.parquet(f"{directory}/{_MANIFEST_DIR}")
    return manifest.withColumn(
        "uri", F.concat(F.lit(f"{get_qualified_uri(spark, directory)}/"), "file")
    )


def repartition_files(files: DataFrame) -> DataFrame:
    """Repartition a file listing, which is so small that Spark would otherwise use a single task."""
    return files.repartition(
        int(files.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    )
