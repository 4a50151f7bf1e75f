"""Streaming tables built from till events."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from turnout.concurrency import concurrently
from turnout.frames import union_all
from turnout.functions.times import add_seconds
from turnout.operators import sessions
from turnout.operators.resolution import FAN_VISIT_KEY
from turnout.scaling.joins import balanced_join
from turnout.sources.scratch import materialize
from turnout.sources.tables import AppendOnlyTable, UpsertTable
from turnout.streaming.live_table import StreamingTable
from turnout.streaming.narrowing import TicketLookup, filter_by_batch_products

_TOTALS_SCHEMA = "purchases long, spend_cents long"


class SpendSessions(StreamingTable):
    """Sessionizes each fan's purchases. The stored sessions are the job's only state."""

    SCHEMA = f"fan_id long, started_at timestamp_ntz, ended_at timestamp_ntz, {_TOTALS_SCHEMA}"

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        fans: DataFrame,
        gap_seconds: int = sessions.SESSION_GAP_SECONDS,
    ):
        key_columns = ["fan_id", "started_at"]
        super().__init__(
            output, UpsertTable(spark, f"{output}/sessions", self.SCHEMA, key_columns)
        )
        self.fans = fans
        self.gap_seconds = gap_seconds

    def absorb(self, batch: DataFrame, version: int) -> None:
        spans = sessions.aggregate_purchase_spans(batch, self.fans, self.gap_seconds)
        if not self.table.exists():
            sessionized = sessions.assign_sessions(spans, self.gap_seconds)
            self.table.upsert(sessions.merge_sessions(sessionized), version)
            return
        spans = materialize(spans)
        stored_sessions = self._sessions_near(spans).withColumn(
            "is_stored", F.lit(True)
        )
        all_spans = union_all([spans, stored_sessions])
        sessionized = materialize(sessions.assign_sessions(all_spans, self.gap_seconds))
        # Delete the old key of any stored session that now starts earlier or merged into another.
        is_superseded = F.col("is_stored") & (
            F.col("started_at") != F.col("session_start")
        )
        self.table.upsert(
            sessions.merge_sessions(sessionized),
            version,
            sessionized.filter(is_superseded),
        )

    def _sessions_near(self, spans: DataFrame) -> DataFrame:
        """Return stored sessions for the batch's fans that end late enough to be extended."""
        cutoff_expr = add_seconds(F.min("started_at"), F.lit(-self.gap_seconds))
        (cutoff,) = spans.agg(cutoff_expr.cast("string")).first()
        recent_sessions = self.table.read().filter(
            F.col("ended_at") >= F.lit(cutoff).cast("timestamp_ntz")
        )
        return recent_sessions.join(spans.select("fan_id"), "fan_id", "semi")


class PostEntryPurchases(StreamingTable):
    """Each resolved attendee's purchases in the hour after entry, from the scan and till streams.

    A late scan can shift the one-hour window, so purchases cannot be aggregated once and discarded.
    Both inputs are stored after parsing, and each batch recomputes only the affected visits.
    """

    _VISIT = "fan_id long, product_id long"
    SCHEMA = f"{_VISIT}, entered_at timestamp_ntz, first_purchase_at timestamp_ntz, {_TOTALS_SCHEMA}"

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        lines: DataFrame,
        transfers: DataFrame,
        fans: DataFrame,
    ):
        super().__init__(
            output, UpsertTable(spark, f"{output}/visits", self.SCHEMA, FAN_VISIT_KEY)
        )
        entry_schema = f"{self._VISIT}, entered_at timestamp_ntz"
        purchase_schema = f"{self._VISIT}, bought_at timestamp_ntz, value_cents long"
        self.entries = AppendOnlyTable(
            spark, f"{output}/entries", entry_schema, ["product_id"]
        )
        self.purchases = AppendOnlyTable(
            spark, f"{output}/purchases", purchase_schema, ["product_id"]
        )
        self.tickets = TicketLookup(lines, transfers)
        self.fans = fans

    def prepare(self, scans: DataFrame, cashless: DataFrame) -> DataFrame:
        """Union the two streams so that a single checkpoint tracks the offsets of both."""
        return union_all(
            [
                scans.drop("scan_id", "gate").withColumn("is_scan", F.lit(True)),
                cashless.drop("cashless_id").withColumn("is_scan", F.lit(False)),
            ]
        )

    def absorb(self, batch: DataFrame, version: int) -> None:
        scans = batch.filter("is_scan")
        cashless = batch.filter(~F.col("is_scan"))
        lines, transfers = self.tickets.of(scans)
        new_rows_by_table = {
            self.entries: sessions.get_entry_times(scans, lines, transfers),
            self.purchases: sessions.get_timestamped_purchases(cashless),
        }
        entries, purchases = concurrently(
            batch.sparkSession,
            lambda table: table.append(new_rows_by_table[table], version),
            new_rows_by_table,
        )
        if self.table.exists():
            affected_visits = (
                union_all([entries, purchases]).select(*FAN_VISIT_KEY).distinct()
            )
            entries, purchases = (
                balanced_join(
                    filter_by_batch_products(table.read(), affected_visits),
                    affected_visits,
                    FAN_VISIT_KEY,
                    "left_semi",
                )
                for table in new_rows_by_table
            )
            entries = sessions.get_earliest_entries(entries)
        self.table.upsert(
            sessions.compute_spend_after_entry(entries, purchases, self.fans), version
        )
