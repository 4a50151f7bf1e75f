"""Readers that load raw tables from ``<folder>/<table>.parquet`` with their declared schemas."""

from collections.abc import Callable, Sequence
from functools import cache, reduce
from operator import or_
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from turnout.sources.files import is_directory
from turnout.sources.layout import PARTITION_COLUMN, filter_by_products
from turnout.sources.schemas import CLUB_TABLE_SCHEMAS, SCHEMAS

# For each column type, a SQL literal that never occurs in source data and sorts after real values.
_MISSING_COLUMN_SENTINELS = {
    "bigint": "9223372036851937541L",
    "double": "1.7976931348519375E308D",
    "string": "'\U0010fffd absent column'",
}


def get_table_path(folder: str, name: str) -> str:
    """Return a table's path, which is either a Parquet file or a directory of them."""
    return f"{folder}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a raw table with its declared schema."""
    return ClubTables.read(spark, folder).table(name)


def stream_table(
    spark: SparkSession, folder: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read a raw table as a stream that picks up files as they are added."""
    # By default Spark would skip a late-arriving file over a week older than the newest one.
    reader = spark.readStream.schema(SCHEMAS[name]).option("maxFileAge", "36500d")
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    if is_directory(spark, get_table_path(folder, name)):
        return reader.parquet(get_table_path(folder, name)).drop(PARTITION_COLUMN)
    # A file stream requires a directory or a glob, so use a glob that matches only this file.
    return reader.parquet(get_table_path(folder, "{" + name + "}"))


def missing_columns(spark: SparkSession, folder: str, name: str) -> list[str]:
    """Return the declared columns missing from any of a table's files, which Spark reads as null.

    Each column is given a sentinel default value, which appears wherever a file lacks the column.
    Parquet footer statistics rule out the sentinel in complete files, so executors skip their rows.
    """
    path = get_table_path(folder, name)
    sentinels = {
        field: _MISSING_COLUMN_SENTINELS[field.dataType.simpleString()]
        for field in SCHEMAS[name]
    }
    sentinel_schema = StructType(
        [
            StructField(f.name, f.dataType, metadata={"EXISTS_DEFAULT": v})
            for f, v in sentinels.items()
        ]
    )
    predicates = {
        field.name: F.col(field.name) == F.expr(value)
        for field, value in sentinels.items()
    }
    incomplete_df = (
        spark.read.schema(sentinel_schema)
        .parquet(path)
        .filter(reduce(or_, predicates.values()))
    )
    is_missing = incomplete_df.agg(
        *[F.some(pred).alias(column) for column, pred in predicates.items()]
    ).first()
    # An empty table yields no sentinels, so check its inferred schema as well.
    actual_columns = spark.read.parquet(path).columns
    return [
        column
        for column in predicates
        if is_missing[column] or column not in actual_columns
    ]


class ClubTables:
    """One club's tables. Each is loaded lazily, so a job requires only those it reads."""

    def __init__(self, load_table: Callable[[str], DataFrame]):
        self._open = cache(load_table)

    @classmethod
    def read(cls, spark: SparkSession, folder: str) -> Self:
        """Create an instance that reads its tables from ``folder``."""
        return cls(
            lambda name: spark.read.schema(SCHEMAS[name]).parquet(
                get_table_path(folder, name)
            )
        )

    def replacing(self, **overrides: DataFrame) -> Self:
        """Return a copy with the named tables replaced."""
        return type(self)(
            lambda name: overrides[name] if name in overrides else self._open(name)
        )

    def table(self, name: str) -> DataFrame:
        """Return a table with its declared columns."""
        df = self._open(name)
        return df.drop(PARTITION_COLUMN) if PARTITION_COLUMN in df.columns else df

    def scans_at(self, product_ids: Sequence[int]) -> DataFrame:
        """Return the scans for the given catalogue products, pruning partitions if partitioned."""
        return filter_by_products(self._open("access_scan"), product_ids)

    def tables(self) -> dict[str, DataFrame]:
        """Return all seven tables, keyed by name."""
        return {name: self.table(name) for name in CLUB_TABLE_SCHEMAS}

    @property
    def products(self) -> DataFrame:
        return self.table("product_catalogue")

    @property
    def fans(self) -> DataFrame:
        return self.table("fan")

    @property
    def payments(self) -> DataFrame:
        return self.table("ticket_transaction")

    @property
    def lines(self) -> DataFrame:
        return self.table("ticket_line")

    @property
    def transfers(self) -> DataFrame:
        return self.table("ticket_transfer")

    @property
    def scans(self) -> DataFrame:
        return self.table("access_scan")

    @property
    def cashless(self) -> DataFrame:
        return self.table("cashless_transaction")
