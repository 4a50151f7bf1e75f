"""Helpers for configuring Spark sessions, inspecting query plans and running jobs concurrently."""

import re
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from turnout.cli import discover_jobs
from turnout.scaling.hot_keys import HOT_KEY_ROWS_SETTING

# Force large-table code paths on a few hundred rows: lower the hot key threshold, and disable
# automatic broadcast joins and AQE partition coalescing.
LARGE_SCALE_CONF = {
    HOT_KEY_ROWS_SETTING: "8",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.shuffle.partitions": "5",
}


class JobRun(NamedTuple):
    plan: str
    rows: pa.Table


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()


def get_executed_plan(df: DataFrame) -> str:
    """Run the query and return its final plan, in which a reused stage appears only once."""
    df.collect()
    return get_physical_plan(df).partition("== Initial Plan ==")[0]


def get_table_scans(df: DataFrame, table_name: str) -> list[dict[str, str]]:
    """Return the filters and read schema of each scan of a table, asserting at least one scan."""
    pattern = re.compile(r"(\w+Filters|ReadSchema): (.*?)(?=, \w+: |$)")
    scan_lines = [
        line
        for line in get_physical_plan(df).splitlines()
        if f"{table_name}.parquet" in line
    ]
    assert scan_lines
    return [dict(pattern.findall(line)) for line in scan_lines]


@contextmanager
def counting_jobs(spark: SparkSession) -> Iterator[Callable[[], int]]:
    """Yield a function that returns the number of Spark jobs this thread started in the block."""
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        yield lambda: len(sc.statusTracker().getJobIdsForGroup(job_group))
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)


def new_session_with_conf(
    spark: SparkSession, settings: Mapping[str, str]
) -> SparkSession:
    """Create an isolated session on the same SparkContext with the given config overrides."""
    session = spark.newSession()
    for key, value in settings.items():
        session.conf.set(key, value)
    return session


@contextmanager
def running_jobs(
    spark: SparkSession, names: Iterable[str], folder: str, settings: Mapping[str, str]
) -> Iterator[dict[str, Future]]:
    """Yield futures keyed by job name. Jobs run concurrently because planning dominates small runs."""

    def run_job(name: str) -> JobRun:
        result_df = discover_jobs()[name](
            new_session_with_conf(spark, settings), folder
        )
        return JobRun(get_physical_plan(result_df), result_df.toArrow())

    pool = ThreadPoolExecutor(6)
    try:
        yield {name: pool.submit(run_job, name) for name in names}
    finally:
        pool.shutdown(cancel_futures=True)
