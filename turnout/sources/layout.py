"""Partitioning of fact tables by catalogue product, so that a job reads only its own fixtures.

Rows with a null or unknown product share the null partition, so orphan IDs add no directories.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PARTITION_COLUMN = "product_part"


def add_partition_column(df: DataFrame, products_df: DataFrame) -> DataFrame:
    """Add the partition column: the row's ``product_id`` if it is in the catalogue, else null.

    The catalogue only grows with the fixture calendar, so its few IDs are inlined to avoid a join.
    """
    known_ids = [row.product_id for row in products_df.select("product_id").collect()]
    return df.withColumn(
        PARTITION_COLUMN,
        F.when(F.col("product_id").isin(known_ids), F.col("product_id")),
    )


def write_partitioned(df: DataFrame, path: str) -> None:
    """Write a DataFrame to a new directory, partitioned if it has the partition column.

    Facts arrive grouped by fixture, so each task writes few partitions and no shuffle is needed.
    """
    df.write.parquet(
        path, partitionBy=[PARTITION_COLUMN] if PARTITION_COLUMN in df.columns else None
    )


def filter_by_products(df: DataFrame, product_ids: Sequence[int]) -> DataFrame:
    """Filter to the given catalogue products and drop the partition column."""
    if PARTITION_COLUMN not in df.columns:
        return df.filter(F.col("product_id").isin(product_ids))
    return df.filter(F.col(PARTITION_COLUMN).cast("long").isin(product_ids)).drop(
        PARTITION_COLUMN
    )


def with_partition_pruning(df: DataFrame) -> DataFrame:
    """Hide the partition column while letting filters on ``product_id`` prune partitions.

    This is for SQL users, who are unaware of the layout. The small null partition is always read.
    """
    if PARTITION_COLUMN not in df.columns:
        return df
    known_df = df.filter(F.isnotnull(PARTITION_COLUMN)).withColumn(
        "product_id", F.col(PARTITION_COLUMN).cast("long")
    )
    return known_df.unionByName(df.filter(F.isnull(PARTITION_COLUMN))).drop(
        PARTITION_COLUMN
    )
