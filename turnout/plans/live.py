"""Jobs that incrementally update stored tables from streams and change feeds.

Each streaming job processes the available data and stops. Rerun it with the same ``output`` to
resume; to process a stream continuously, start its class in ``turnout.streaming``.
"""

from pyspark.sql import DataFrame, SparkSession

from turnout.frames import union_all
from turnout.operators import resolution, webhooks
from turnout.plans.season import Season
from turnout.sources.estate import read_table, stream_table
from turnout.sources.scratch import materialize, create_scratch_dir
from turnout.sources.versions import publish_and_read
from turnout.streaming.attendance_store import AttendanceStore
from turnout.streaming.feeds import TicketLineUpsertTable, ScanUpsertTable
from turnout.streaming.tills import PostEntryPurchases, SpendSessions
from turnout.streaming.turnstiles import (
    BarcodeLossMonitor,
    LapsedSegment,
    RepeatScanAlerts,
    ResolvedScans,
)


def ingest_scan_webhooks(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Validate raw turnstile messages, storing valid ones as typed rows and quarantining the rest.

    Publishes the tables ``accepted`` and ``quarantine`` and returns one row per delivery.
    """
    validated_df = materialize(
        webhooks.validate_deliveries(read_table(spark, data_dir, "scan_webhook"))
    )
    tables = {
        "accepted": webhooks.get_accepted_deliveries(validated_df).distinct(),
        "quarantine": webhooks.get_rejected_deliveries(validated_df),
    }
    published_tables = publish_and_read(
        spark, output or create_scratch_dir(spark, "deliveries"), tables
    )
    return union_all(published_tables.values()).drop("payload")


def stream_scan_upsert(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Upsert the webhook stream into the scan table, handling retries and late messages."""
    initial_df = read_table(spark, data_dir, "access_scan")
    scan_table = ScanUpsertTable(
        spark, output or create_scratch_dir(spark, "scans"), initial_df
    )
    current_df = scan_table.catch_up(stream_table(spark, data_dir, "scan_webhook"))
    return webhooks.with_change_status(current_df, initial_df)


def merge_ticket_line_changes(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Merge cancellations, corrections, new lines and deletions into the stored ticket lines."""
    initial_df = read_table(spark, data_dir, "ticket_line")
    line_table = TicketLineUpsertTable(
        spark, output or create_scratch_dir(spark, "lines"), initial_df
    )
    line_table.absorb(read_table(spark, data_dir, "ticket_line_change"))
    return line_table.read()


def refresh_attendance(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Store attendance, apply late scans and ticket corrections, and return the changes.

    Each ``output`` is tied to one source dataset. Later runs apply only new feed records and
    return all changes since the first run.
    """
    season = Season.read(spark, data_dir)
    store = AttendanceStore(spark, output or create_scratch_dir(spark, "attendance"))
    store.seed(season)
    new_scans_df = webhooks.get_latest_scans(
        webhooks.validate_deliveries(season.table("scan_webhook"))
    )
    store.refresh(season, new_scans_df, season.table("ticket_line_change"))
    return store.moves()


def stream_resolve_scans(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Resolve scans into a stored table as they arrive, and summarise it by product and outcome."""
    season = Season.read(spark, data_dir)
    output = output or create_scratch_dir(spark, "resolved")
    resolved_scans = ResolvedScans(spark, output, season.lines, season.transfers)
    scan_stream = stream_table(spark, data_dir, "access_scan")
    return resolution.summarize_resolution_by_product(
        resolved_scans.catch_up(scan_stream)
    )


def stream_capture_monitor(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Monitor barcode loss per gate and 15-minute window, so failing gates can be fixed in time."""
    monitor = BarcodeLossMonitor(spark, output or create_scratch_dir(spark, "monitor"))
    return monitor.catch_up(stream_table(spark, data_dir, "access_scan"))


def stream_repeat_scan_alerts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Flag barcodes rescanned within 15 minutes, which indicates a double read or ticket passback."""
    alerts = RepeatScanAlerts(spark, output or create_scratch_dir(spark, "repeats"))
    return alerts.catch_up(stream_table(spark, data_dir, "access_scan"))


def stream_lapsed_segment(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Update the lapsed segment, removing each holder as soon as a scan is attributed to them."""
    season = Season.read(spark, data_dir)
    output = output or create_scratch_dir(spark, "segment")
    segment = LapsedSegment(
        spark, output, season.lines, season.transfers, season.holders, season.window
    )
    return segment.catch_up(stream_table(spark, data_dir, "access_scan"))


def stream_spend_sessions(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Sessionise each fan's purchases, starting a new session after a gap of over 20 minutes."""
    fans_df = read_table(spark, data_dir, "fan")
    sessions = SpendSessions(
        spark, output or create_scratch_dir(spark, "sessions"), fans_df
    )
    return sessions.catch_up(stream_table(spark, data_dir, "cashless_transaction"))


def stream_entry_to_purchase(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Join the scan and till streams to find each resolved attendee's first-hour purchases."""
    season = Season.read(spark, data_dir)
    output = output or create_scratch_dir(spark, "first-hour")
    purchases = PostEntryPurchases(
        spark, output, season.lines, season.transfers, season.fans
    )
    return purchases.catch_up(
        stream_table(spark, data_dir, "access_scan"),
        stream_table(spark, data_dir, "cashless_transaction"),
    )
