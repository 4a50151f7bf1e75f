"""SQL views over the cleaned and resolved layer, so reports need not query the raw tables."""

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from turnout.operators import cleaning, resolution
from turnout.sources.estate import ClubTables, get_table_path
from turnout.sources.layout import (
    PARTITION_COLUMN,
    add_partition_column,
    with_partition_pruning,
)
from turnout.sources.versions import publish_and_read, get_published_dir


class ResolvedLayer(NamedTuple):
    """The four views of the resolved layer. Field names are also the SQL view names."""

    v_transaction_clean: DataFrame
    v_ticket_line_clean: DataFrame
    v_scan_resolved: DataFrame
    v_fan_fixture_attendance: DataFrame


# Tables backing the views. Attendance is derived from the resolved scans.
_TABLES = ("clean_payments", "clean_lines", "resolved_scans")


def publish_layer(
    spark: SparkSession, club_tables: ClubTables, output_dir: str | None = None
) -> ResolvedLayer:
    """Create or replace the temp views, backed by tables written to ``output_dir`` if it is set."""
    tables = [
        cleaning.clean_transactions(club_tables.payments),
        cleaning.clean_ticket_lines(club_tables.lines, club_tables.products),
        resolution.resolve_scans(
            club_tables.scans, club_tables.lines, club_tables.transfers
        ),
    ]
    if output_dir:
        tables[-1] = add_partition_column(tables[-1], club_tables.products)
        tables = publish_and_read(
            spark, output_dir, dict(zip(_TABLES, tables))
        ).values()
    return _define_views(spark, *tables)


def open_layer(spark: SparkSession, output_dir: str) -> ResolvedLayer:
    """Register the temp views over the layer most recently published to ``output_dir``."""
    published_dir = get_published_dir(spark, output_dir)
    payments_path, lines_path, scans_path = (
        get_table_path(published_dir, name) for name in _TABLES
    )
    scans_df = spark.read.schema(
        f"{resolution.RESOLVED_SCAN_SCHEMA}, {PARTITION_COLUMN} long"
    ).parquet(scans_path)
    return _define_views(
        spark,
        spark.read.parquet(payments_path),
        spark.read.parquet(lines_path),
        scans_df,
    )


def _define_views(
    spark: SparkSession,
    payments_df: DataFrame,
    lines_df: DataFrame,
    scans_df: DataFrame,
) -> ResolvedLayer:
    scans_df = with_partition_pruning(scans_df)
    layer = ResolvedLayer(
        payments_df, lines_df, scans_df, resolution.fan_attendance(scans_df)
    )
    for view_name, df in layer._asdict().items():
        df.createOrReplaceTempView(view_name)
    return ResolvedLayer(*map(spark.table, ResolvedLayer._fields))
