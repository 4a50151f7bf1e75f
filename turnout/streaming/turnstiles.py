"""Streaming tables built from turnstile scans."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from turnout.functions.measures import zero_flag
from turnout.functions.times import floor_time, parse_time, add_seconds
from turnout.operators import capture, entries, resolution
from turnout.operators.resolution import BARCODE_VISIT_KEY
from turnout.scaling.joins import balanced_join
from turnout.sources.scratch import materialize
from turnout.sources.tables import AppendOnlyTable, UpsertTable
from turnout.streaming.live_table import StreamingTable
from turnout.streaming.narrowing import TicketLookup, filter_by_batch_products


class ResolvedScans(StreamingTable):
    """Resolves incoming scans against the stored tickets and transfers."""

    SCHEMA = resolution.RESOLVED_SCAN_SCHEMA

    def __init__(
        self, spark: SparkSession, output: str, lines: DataFrame, transfers: DataFrame
    ):
        table = AppendOnlyTable(
            spark, f"{output}/resolved_scans", self.SCHEMA, ["product_id"]
        )
        super().__init__(output, table)
        self.tickets = TicketLookup(lines, transfers)

    def absorb(self, batch: DataFrame, version: int) -> None:
        lines, transfers = self.tickets.of(batch)
        self.table.append(resolution.resolve_scans(batch, lines, transfers), version)


class BarcodeLossMonitor(StreamingTable):
    """Tracks the missing-barcode rate per gate and 15-minute window.

    The counts are kept in Spark's state store: two counters per gate and window, regardless of
    scan volume. Each batch upserts the windows that changed.
    """

    SCHEMA = """gate string, window_start timestamp_ntz, scans long, no_identifier long,
        pct double, alert boolean"""

    output_mode = "update"

    def __init__(self, spark: SparkSession, output: str):
        key_columns = ["gate", "window_start"]
        super().__init__(
            output, UpsertTable(spark, f"{output}/windows", self.SCHEMA, key_columns)
        )

    def prepare(self, scans: DataFrame) -> DataFrame:
        return capture.compute_loss_per_window(scans)

    def absorb(self, batch: DataFrame, version: int) -> None:
        # Spark's state store requires the batch to be evaluated exactly once, even on replay.
        self.table.upsert(materialize(batch), version)


class RepeatScanAlerts(StreamingTable):
    """Flags barcodes scanned again within ``within_seconds`` at the same fixture.

    A late scan can only shorten the gap between consecutive scans. Alerts are therefore inserted
    or updated but never deleted, and only stored scans close in time to a new one are read back.
    """

    _SCAN = "scan_id long, product_id long, ticket_identifier string, scan_time timestamp_ntz"
    SCHEMA = f"{_SCAN}, previous_scan_id long, gap_seconds long, same_gate boolean"

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        within_seconds: int = entries.REPEAT_WINDOW_SECONDS,
    ):
        super().__init__(
            output, UpsertTable(spark, f"{output}/alerts", self.SCHEMA, ["scan_id"])
        )
        history_schema = f"{self._SCAN}, gate string"
        self.history = AppendOnlyTable(
            spark, f"{output}/scans", history_schema, ["product_id"]
        )
        self.within_seconds = within_seconds

    def absorb(self, batch: DataFrame, version: int) -> None:
        new_scans = self.history.append(entries.filter_comparable_scans(batch), version)
        scans = self._scans_near(new_scans) if self.table.exists() else new_scans
        self.table.upsert(
            entries.find_repeated_scans(scans, self.within_seconds), version
        )

    def _scans_near(self, new_scans: DataFrame) -> DataFrame:
        """Return stored scans in the same or an adjacent time bucket as a new scan of that barcode.

        Buckets are ``within_seconds`` wide and are read in full, so no scan can be missed
        between two scans that raise an alert.
        """
        time_bucket = floor_time(F.col("scan_time"), self.within_seconds)
        nearby_buckets = [
            add_seconds(time_bucket, F.lit(offset * self.within_seconds))
            for offset in (-1, 0, 1)
        ]
        lookup_keys = new_scans.select(
            *BARCODE_VISIT_KEY, F.explode(F.array(*nearby_buckets)).alias("stretch")
        )
        stored_scans = filter_by_batch_products(
            self.history.read(), new_scans
        ).withColumn("stretch", time_bucket)
        return balanced_join(
            stored_scans, lookup_keys.distinct(), lookup_keys.columns, "left_semi"
        ).drop("stretch")


class LapsedSegment(StreamingTable):
    """Campaign segment of holders, each lapsed until credited with a scan in the fixture window."""

    SCHEMA = "fan_id long, window_fixtures array<long>, last_seen_at timestamp_ntz"

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        lines: DataFrame,
        transfers: DataFrame,
        holders: DataFrame,
        window: Sequence[int],
    ):
        super().__init__(
            output, UpsertTable(spark, f"{output}/holders", self.SCHEMA, ["fan_id"])
        )
        self.tickets = TicketLookup(lines, transfers)
        self.window = list(window)
        self.table.seed(
            holders.withColumns(
                {"window_fixtures": F.array(), "last_seen_at": F.lit(None)}
            )
        )

    def absorb(self, batch: DataFrame, version: int) -> None:
        last_scan_time = F.max(parse_time(F.col("scanned_at"))).alias("seen_at")
        visits = resolution.aggregate_barcode_visits(batch, last_scan_time)
        window_product_id = F.when(
            F.col("product_id").isin(self.window), F.col("product_id")
        )
        fan_activity = (
            resolution.credit_visits(visits, *self.tickets.of(batch))
            .groupBy(F.col("attendee_fan_id").alias("fan_id"))
            .agg(
                F.max("seen_at").alias("seen_at"),
                F.collect_set(window_product_id).alias("fixtures"),
            )
        )
        updated_holders = fan_activity.join(self.table.read(), "fan_id").select(
            "fan_id",
            F.array_union("window_fixtures", "fixtures").alias("window_fixtures"),
            F.greatest("last_seen_at", "seen_at").alias("last_seen_at"),
        )
        self.table.upsert(updated_holders, version)

    def read(self) -> DataFrame:
        fixture_count = F.size("window_fixtures").cast("long")
        return self.table.read().select(
            "fan_id",
            fixture_count.alias("resolved_fixtures"),
            zero_flag(fixture_count).alias("in_resolved_segment"),
            "last_seen_at",
        )
