"""Partitioned storage for scans, till events and resolved scans, with per-fixture reloads."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from turnout.frames import union_all
from turnout.functions.measures import sum_or_zero
from turnout.operators import catalogue, resolution
from turnout.sources.estate import ClubTables, get_table_path
from turnout.sources.files import child_names
from turnout.sources.layout import (
    PARTITION_COLUMN,
    filter_by_products,
    add_partition_column,
    with_partition_pruning,
)
from turnout.sources.schemas import SCHEMAS
from turnout.sources.versions import (
    VersionedDirectory,
    publish_tables,
    get_published_dir,
)

RAW_FACT_TABLES = ("access_scan", "cashless_transaction")

# Maps each stored table to its row count column in the inventory.
_COUNT_COLUMN_BY_TABLE = {
    "access_scan": "scans",
    "cashless_transaction": "till_events",
    "resolved_scans": "resolved_rows",
}


class FixtureStore:
    """Store for the ``access_scan``, ``cashless_transaction`` and ``resolved_scans`` tables.

    A full load publishes all partitions at once. A reload publishes one product's partition of each
    table under that load, overriding the original partitions until the next full load.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def load(self, club_tables: ClubTables) -> None:
        """Publish all fact tables, replacing any previously stored data."""
        publish_tables(self.spark, self.root, _partition_fact_tables(club_tables))

    def reload(self, club_tables: ClubTables, product_id: int) -> None:
        """Overwrite one catalogue product with its rows in ``club_tables``, even if there are none."""
        if filter_by_products(club_tables.products, [product_id]).isEmpty():
            raise ValueError(f"Product {product_id} is not in the catalogue")
        product_facts = {
            name: filter_by_products(club_tables.table(name), [product_id])
            for name in RAW_FACT_TABLES
        }
        reload_dir = f"{get_published_dir(self.spark, self.root)}/reloads/{product_id}"
        publish_tables(
            self.spark,
            reload_dir,
            _partition_fact_tables(club_tables.replacing(**product_facts)),
        )

    def read(
        self, table_name: str, product_ids: Sequence[int] | None = None
    ) -> DataFrame:
        """Read a stored table, optionally only the partitions of the given catalogue products."""
        df = self._parts(table_name)
        return (
            with_partition_pruning(df)
            if product_ids is None
            else filter_by_products(df, product_ids)
        )

    def inventory(self, products_df: DataFrame) -> DataFrame:
        """Return row counts and lapse window position per product, including the default partition."""
        window_ids = F.lit(catalogue.get_recent_fixture_ids(products_df)).cast(
            "array<long>"
        )
        window_position = F.nullif(
            F.array_position(window_ids, F.col("product_id")), F.lit(0)
        ).cast("int")
        default_partition_df = self.spark.range(1).select(
            F.lit(None).cast("long").alias("product_id")
        )
        count_dfs = [
            self._parts(name)
            .groupBy(PARTITION_COLUMN)
            .count()
            .toDF("product_id", column)
            for name, column in _COUNT_COLUMN_BY_TABLE.items()
        ]
        return (
            union_all(
                [
                    products_df.select("product_id", "product_type"),
                    default_partition_df,
                    *count_dfs,
                ]
            )
            .groupBy("product_id")
            .agg(
                F.max("product_type").alias("product_type"),
                window_position.alias("window_place"),
                *[
                    sum_or_zero(column).alias(column)
                    for column in _COUNT_COLUMN_BY_TABLE.values()
                ],
            )
        )

    def _parts(self, table_name: str) -> DataFrame:
        schema_ddl = (
            SCHEMAS[table_name].toDDL()
            if table_name in RAW_FACT_TABLES
            else resolution.RESOLVED_SCAN_SCHEMA
        )

        def read_version(version_dir: str) -> DataFrame:
            reader = self.spark.read.schema(f"{schema_ddl}, {PARTITION_COLUMN} long")
            return reader.parquet(get_table_path(version_dir, table_name))

        base_dir = get_published_dir(self.spark, self.root)
        reload_dirs = {
            int(product_id): version.folder
            for product_id in child_names(self.spark, f"{base_dir}/reloads")
            for version in VersionedDirectory(
                self.spark, f"{base_dir}/reloads/{product_id}"
            ).current()
        }
        # A product added to the catalogue after the full load has its old rows in the default
        # partition, so filter on product_id as well as the partition column.
        base_df = read_version(base_dir)
        for column in (PARTITION_COLUMN, "product_id") if reload_dirs else ():
            base_df = base_df.filter(
                F.isnull(column) | ~F.col(column).isin(list(reload_dirs))
            )
        return union_all([base_df, *map(read_version, reload_dirs.values())])


def _partition_fact_tables(club_tables: ClubTables) -> dict[str, DataFrame]:
    resolved_df = resolution.resolve_scans(
        club_tables.scans, club_tables.lines, club_tables.transfers
    )
    fact_tables = zip(
        _COUNT_COLUMN_BY_TABLE, [*map(club_tables.table, RAW_FACT_TABLES), resolved_df]
    )
    return {
        name: add_partition_column(df, club_tables.products) for name, df in fact_tables
    }
