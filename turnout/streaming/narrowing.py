"""Predicate pushdown that prunes large stored tables to the rows a micro-batch may need.

This is only an optimization: a batch with too many rows or distinct keys uses the full tables.
"""

from contextvars import Context
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from turnout.operators.resolution import BARCODE_KEY, LINE_KEY
from turnout.scaling.hot_keys import is_small
from turnout.scaling.joins import balanced_join
from turnout.sources.scratch import materialize

_MAX_PUSHDOWN_PRODUCTS = 64
_MAX_PUSHDOWN_BARCODES = 10_000


def filter_by_batch_products(history: DataFrame, batch: DataFrame) -> DataFrame:
    """Filter ``history`` to the batch's products so that Parquet skips the rest of the season."""
    products = batch.select("product_id").distinct().take(_MAX_PUSHDOWN_PRODUCTS + 1)
    if len(products) > _MAX_PUSHDOWN_PRODUCTS:
        return history
    return history.filter(
        F.col("product_id").isin([row.product_id for row in products])
    )


class TicketLookup:
    """Looks up the ticket lines and transfers that may match a batch of scans.

    On the first small batch, both tables are materialized once, sorted by barcode hash. Each batch
    then pushes its hashes down to Parquet, which skips pages that contain none of them. A hash
    collision is harmless: it only returns an extra line.
    """

    def __init__(self, lines: DataFrame, transfers: DataFrame):
        self.lines = lines
        self.transfers = transfers

    def of(self, scans: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Return the lines and transfers to resolve ``scans`` against."""
        if is_small(self.lines):
            return self.lines, self.transfers
        hashes = scans.select(F.xxhash64(*BARCODE_KEY)).take(_MAX_PUSHDOWN_BARCODES + 1)
        if len(hashes) > _MAX_PUSHDOWN_BARCODES:
            return self.lines, self.transfers
        # Build the IN list as SQL text so it takes one JVM call instead of one per value.
        hash_literals = ", ".join({f"{value}L" for (value,) in hashes}) or "NULL"
        lines, transfers = (
            df.filter(f"barcode_hash IN ({hash_literals})") for df in self._by_hash
        )
        return lines.drop("barcode_hash"), transfers.drop("barcode_hash")

    @cached_property
    def _by_hash(self) -> tuple[DataFrame, DataFrame]:
        def materialize_sorted(df: DataFrame) -> DataFrame:
            partitioned = df.repartitionByRange("barcode_hash", F.xxhash64(*df.columns))
            # Run in a new context because the result must outlive the batch's scratch scope.
            return Context().run(
                materialize, partitioned.sortWithinPartitions("barcode_hash")
            )

        barcoded_lines = self.lines.select(
            *LINE_KEY, *BARCODE_KEY, "purchaser_fan_id"
        ).dropna(subset=BARCODE_KEY)
        lines = materialize_sorted(
            barcoded_lines.withColumn("barcode_hash", F.xxhash64(*BARCODE_KEY))
        )
        hashes = lines.select(*LINE_KEY, "barcode_hash")
        return lines, materialize_sorted(
            balanced_join(self.transfers, hashes, LINE_KEY, "inner")
        )
