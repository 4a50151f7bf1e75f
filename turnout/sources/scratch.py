"""Scratch storage for intermediate results that survives executor loss."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import AbstractContextManager, contextmanager
from contextvars import ContextVar
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

from turnout.session import using_setting
from turnout.sources.files import create_directory, remove_owned_directory

CHECKPOINT_DIR_CONFIG_KEY = "spark.checkpoint.dir"

_scoped_scratch_dirs: ContextVar[list[str]] = ContextVar("made_in_scope")
_scratch_dir_by_df: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def create_scratch_dir(spark: SparkSession, prefix: str) -> str:
    """Create an empty directory under the shared checkpoint root, deleted on application exit."""
    scratch_dir = _generate_scratch_path(spark, prefix)
    create_directory(spark, scratch_dir)
    remove_owned_directory(spark, scratch_dir, at_exit=True)
    return scratch_dir


def materialize(rows: DataFrame, compression: str = "snappy") -> DataFrame:
    """Write ``rows`` to shared storage and return a DataFrame backed by the written files.

    This truncates the lineage, and downstream joins are planned on the actual data size. The files
    are kept until released, or until the enclosing ``scratch_scope`` or the application ends.
    """
    spark = rows.sparkSession
    scratch_dir = _generate_scratch_path(spark, "rows")
    # The write fails if the directory exists, so cleanup only ever deletes one created here.
    rows.write.mode("errorifexists").parquet(scratch_dir, compression=compression)
    if (scoped_dirs := _scoped_scratch_dirs.get(None)) is not None:
        scoped_dirs.append(scratch_dir)
    else:
        remove_owned_directory(spark, scratch_dir, at_exit=True)
    materialized_df = spark.read.schema(rows.schema).parquet(scratch_dir)
    _scratch_dir_by_df[materialized_df] = scratch_dir
    return materialized_df


def release_materialized(*dfs: DataFrame) -> None:
    """Delete the files backing ``materialize`` results that will not be read again."""
    for df in dfs:
        remove_owned_directory(df.sparkSession, _scratch_dir_by_df.pop(df))


def replace_materialized(previous_df: DataFrame, rows: DataFrame) -> DataFrame:
    """Materialize the next iteration's state, then release the previous one."""
    materialized_df = materialize(rows)
    release_materialized(previous_df)
    return materialized_df


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the data this thread materializes in the block on exit, for long-running jobs."""
    scoped_dirs = []
    token = _scoped_scratch_dirs.set(scoped_dirs)
    try:
        yield
    finally:
        _scoped_scratch_dirs.reset(token)
        for scratch_dir in scoped_dirs:
            remove_owned_directory(spark, scratch_dir)


def shuffle_cleanup_scope(spark: SparkSession) -> AbstractContextManager[None]:
    """Enable shuffle file cleanup after each query, for loops that materialize every iteration.

    Shuffle files would otherwise accumulate until the JVM runs garbage collection.
    """
    return using_setting(
        spark, "spark.sql.classic.shuffleDependency.fileCleanup.enabled", "true"
    )


def _generate_scratch_path(spark: SparkSession, prefix: str) -> str:
    return f"{_get_checkpoint_root(spark)}/turnout-{prefix}-{uuid.uuid4().hex}"


def _get_checkpoint_root(spark: SparkSession) -> str:
    """The folder that ``spark.checkpoint.dir`` names.

    Only a local session may do without one: on a cluster, a temporary folder would be a different
    one on every machine.
    """
    context = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_DIR_CONFIG_KEY, None) or context.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if context.master.partition("[")[0] != "local":
        raise ValueError(
            f"Set {CHECKPOINT_DIR_CONFIG_KEY} to a folder that all executors can reach"
        )
    context.setCheckpointDir(tempfile.mkdtemp(prefix="turnout-"))
    return context.getCheckpointDir()
