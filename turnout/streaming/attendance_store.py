"""A persisted attendance table that applies corrections incrementally."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from turnout.frames import union_all
from turnout.operators import changes
from turnout.operators.resolution import BARCODE_KEY, BARCODE_VISIT_KEY, FAN_VISIT_KEY
from turnout.sources.estate import ClubTables
from turnout.sources.scratch import materialize
from turnout.sources.tables import UpsertTable

_VISIT_CREDIT_COLUMNS = [*BARCODE_KEY, *FAN_VISIT_KEY]


class AttendanceStore:
    """Stores attendance per fan and fixture, along with the barcodes credited to each visit."""

    def __init__(self, spark: SparkSession, output: str):
        visit_schema = "fan_id long, product_id long"
        self.attendance = UpsertTable(
            spark, f"{output}/attendance", visit_schema, FAN_VISIT_KEY
        )
        self.credits = UpsertTable(
            spark,
            f"{output}/credits",
            f"ticket_identifier string, {visit_schema}",
            _VISIT_CREDIT_COLUMNS,
        )
        change_schema = f"{visit_schema}, first_change string, change_type string"
        self.changes = UpsertTable(
            spark, f"{output}/changes", change_schema, FAN_VISIT_KEY
        )

    def seed(self, tables: ClubTables) -> None:
        """Load the initial attendance from the club tables, unless already seeded."""
        if not self.credits.exists():
            self.credits.seed(
                changes.compute_barcode_credits(
                    tables.scans, tables.lines, tables.transfers
                )
            )
        self.attendance.seed(self.credits.read().select(*FAN_VISIT_KEY).distinct())

    def refresh(
        self, tables: ClubTables, new_scans: DataFrame, line_changes: DataFrame
    ) -> DataFrame:
        """Apply corrections to the stored attendance and return the added and removed visits.

        ``new_scans`` has one row per late or corrected scan. Only the affected barcodes are
        resolved again. Their credits are written last, which makes the refresh idempotent:
        rerunning an interrupted refresh completes it, and rerunning a completed one writes nothing.
        """
        new_scans = materialize(new_scans.select("scan_id", *BARCODE_VISIT_KEY))
        new_lines = materialize(changes.get_line_replacements(line_changes))
        affected_dfs = [
            changes.find_affected_barcodes(
                tables.scans, new_scans, "scan_id", "product_id"
            ),
            changes.find_affected_barcodes(
                tables.lines, new_lines, "ticket_line_id", "purchaser_fan_id"
            ),
        ]
        barcodes = materialize(union_all(affected_dfs).distinct())

        stored_credits = self.credits.read()
        scans = changes.get_current_rows(tables.scans, new_scans, "scan_id", barcodes)
        lines = changes.get_current_rows(
            tables.lines, new_lines, "ticket_line_id", barcodes
        )
        new_credits = changes.compute_barcode_credits(
            scans, materialize(lines), tables.transfers
        )
        deltas = materialize(
            changes.compute_credit_deltas(
                changes.filter_by_barcodes(stored_credits, barcodes), new_credits
            )
        )
        visit_changes = materialize(
            changes.compute_visit_changes(stored_credits, deltas)
        )
        if deltas.isEmpty():
            return visit_changes

        self._log(visit_changes)
        is_visit_added = F.col("change_type") == changes.ADDED
        is_credit_added = F.col("shift") > 0
        self.attendance.upsert(
            visit_changes.filter(is_visit_added),
            removed=visit_changes.filter(~is_visit_added),
        )
        self.credits.upsert(
            deltas.filter(is_credit_added), removed=deltas.filter(~is_credit_added)
        )
        return visit_changes

    def read(self) -> DataFrame:
        """Return ``fan_id, product_id`` for every visit."""
        return self.attendance.read()

    def moves(self) -> DataFrame:
        """Return the net visit additions and removals across all refreshes since seeding."""
        net_changes = self.changes.read().filter(
            F.col("change_type") == F.col("first_change")
        )
        return net_changes.drop("first_change")

    def _log(self, visit_changes: DataFrame) -> None:
        """Record each visit's latest change and keep its first, which implies its seeded state."""
        visit_key = F.struct(*FAN_VISIT_KEY).alias("visit")
        previous_changes = self.changes.read().select(visit_key, "first_change")
        joined = visit_changes.select("*", visit_key).join(
            previous_changes, "visit", "left"
        )
        first_change = F.coalesce("first_change", "change_type")
        self.changes.upsert(joined.withColumn("first_change", first_change))
