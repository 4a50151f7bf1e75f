"""Combine fan activity from all of the club's source systems into a single event timeline."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from turnout.frames import explode_records, union_all
from turnout.functions.times import parse_time
from turnout.operators import resolution, spend
from turnout.scaling.joins import balanced_join
from turnout.scaling.windows import look_back
from turnout.sources.estate import ClubTables

_DETAIL_COLUMNS = ["activity", "record_id", "product_id"]


def build_activity_events(tables: ClubTables) -> DataFrame:
    """Return ``fan_id, activity, record_id, product_id, event_at`` per event, not deduplicated.

    ``record_id`` identifies the scan for an entry, the till event for a till purchase, and the
    ticket line otherwise. Entries are attributed to the actual attendee. ``fan_id`` is null for
    unattributable events, and ``event_at`` is null if the timestamp cannot be parsed.
    """
    payment_times = tables.payments.select(
        "transaction_id", _parse_event_time("payment_date")
    )
    ticket_purchases = balanced_join(
        tables.lines, payment_times, ["transaction_id"], row_id=resolution.LINE_KEY
    )
    transfers = tables.transfers.select("*", _parse_event_time("transferred_at"))
    scans = tables.scans.select("*", _parse_event_time("scanned_at"))
    entries = resolution.resolve_scans(
        scans, tables.lines, tables.transfers, carry=["event_at"]
    )
    till_purchases = tables.cashless.filter(spend.is_purchase()).select(
        "*", _parse_event_time("occurred_at")
    )
    attributed_purchases = spend.attribute_cashless(
        till_purchases, tables.fans, carry=["event_at"]
    )
    return union_all(
        [
            _to_events(
                ticket_purchases, "ticket_line_id", ticket_bought="purchaser_fan_id"
            ),
            _to_events(
                transfers,
                "ticket_line_id",
                ticket_given="from_fan_id",
                ticket_received="to_fan_id",
            ),
            _to_events(entries, "scan_id", entry="attendee_fan_id"),
            _to_events(attributed_purchases, "cashless_id", till_purchase="fan_id"),
        ]
    )


def number_events_per_fan(events: DataFrame) -> DataFrame:
    """Deduplicate attributed events and number them from 1 per fan, by time then detail columns.

    ``events`` should already be materialized.
    """
    attributed_events = events.filter(F.isnotnull("fan_id"))
    numbered_events = look_back(
        attributed_events,
        ["fan_id"],
        ["event_at", *_DETAIL_COLUMNS],
        number="event_number",
    )
    return numbered_events.select(
        "fan_id", "event_number", *_DETAIL_COLUMNS, "event_at"
    )


def get_unattributed_events(events: DataFrame) -> DataFrame:
    """Return the distinct events with a null ``fan_id``."""
    return events.filter(F.isnull("fan_id")).drop("fan_id").distinct()


def _parse_event_time(column: str) -> Column:
    return parse_time(F.col(column)).alias("event_at")


def _to_events(
    df: DataFrame, record_id_column: str, **fan_column_by_activity: str
) -> DataFrame:
    fan_activities = explode_records(
        {"fan_id": F.col(column), "activity": activity}
        for activity, column in fan_column_by_activity.items()
    )
    return df.select(
        fan_activities,
        F.col(record_id_column).alias("record_id"),
        "product_id",
        "event_at",
    )
