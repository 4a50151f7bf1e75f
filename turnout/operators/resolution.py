"""Attribute each turnstile scan to the fan who used the ticket.

Scans are joined to ticket lines on barcode. The attendee is, in order of precedence, the borrower
of the seat for the scanned fixture, the recipient of a whole-ticket transfer, or the purchaser. An
unmatched scan still counts as a visit, so it is kept and flagged but never attributed to a fan.

``resolve_scans`` keeps every scan. Analyses that only need attendance use
``aggregate_barcode_visits`` and ``credit_visits`` instead, which deduplicate before the first join.
"""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from turnout.frames import latest_per_key
from turnout.functions.times import parse_time
from turnout.scaling.hot_keys import NO_HOT_KEYS, find_hot_keys
from turnout.scaling.joins import balanced_join

# Resolution outcomes, in order of precedence.
NO_IDENTIFIER = "unattributable_no_identifier"
ORPHAN_IDENTIFIER = "unattributable_orphan_identifier"
SEAT_SHARE = "resolved_seat_share"
TRANSFER = "resolved_transfer"
PURCHASER = "resolved_purchaser"

BARCODE_KEY = ["ticket_identifier"]
LINE_KEY = ["ticket_line_id"]
SEAT = ["ticket_line_id", "product_id"]
BARCODE_VISIT_KEY = ["ticket_identifier", "product_id"]
FAN_VISIT_KEY = ["fan_id", "product_id"]

RESOLVED_SCAN_SCHEMA = """scan_id long, product_id long, gate string, ticket_identifier string,
    ticket_line_id long, purchaser_fan_id long, attendee_fan_id long, resolution string"""

_SCAN = ["scan_id", "product_id", "gate", "ticket_identifier"]


def resolve_scans(
    scans: DataFrame, lines: DataFrame, transfers: DataFrame, carry: Sequence[str] = ()
) -> DataFrame:
    """Return every scan with its line, purchaser, ``attendee_fan_id`` and ``resolution``.

    Duplicate join keys fan out: a barcode on several lines, or several transfers of one line,
    produce one row per combination. ``carry`` lists additional scan columns to pass through.
    """
    return _resolve(scans.select(*_SCAN, *carry), lines, transfers, fans_out=True)


def resolve_scans_latest(
    scans: DataFrame, lines: DataFrame, transfers: DataFrame
) -> DataFrame:
    """Return exactly one row per scan, using the barcode's latest line and its latest transfers."""
    latest_lines = lines.groupBy("ticket_identifier").agg(
        F.max("ticket_line_id").alias("ticket_line_id"),
        F.max_by("purchaser_fan_id", "ticket_line_id").alias("purchaser_fan_id"),
    )
    parsed_transfers = parse_transfers(transfers).drop("from_fan_id")
    latest_transfers = latest_per_key(
        parsed_transfers, SEAT, ["transferred_at", "to_fan_id"]
    )
    return _resolve(scans.select(_SCAN), latest_lines, latest_transfers, fans_out=False)


def count_by_resolution(resolved: DataFrame) -> DataFrame:
    """Count the resolved rows for each outcome present in the data."""
    return resolved.groupBy("resolution").agg(F.count("*").alias("scans"))


def summarize_resolution_by_product(resolved: DataFrame) -> DataFrame:
    """Count rows, distinct scans and distinct attendees per product and outcome."""
    return resolved.groupBy("product_id", "resolution").agg(
        F.count("*").alias("resolved_rows"),
        F.count_distinct("scan_id").alias("scans"),
        F.count_distinct("attendee_fan_id").alias("attendees"),
    )


def parse_transfers(transfers: DataFrame) -> DataFrame:
    """Drop transfers without a recipient and parse ``transferred_at``."""
    with_recipient = transfers.filter(F.isnotnull("to_fan_id"))
    return with_recipient.withColumn(
        "transferred_at", parse_time(F.col("transferred_at"))
    )


def aggregate_barcode_visits(scans: DataFrame, *aggregates: Column) -> DataFrame:
    """Return one row per scanned barcode and product, with optional ``aggregates`` of its scans.

    Downstream steps see one row per product no matter how often a barcode was scanned.
    """
    with_barcode = scans.filter(F.isnotnull("ticket_identifier"))
    if not aggregates:
        return with_barcode.select(*BARCODE_VISIT_KEY).distinct()
    return with_barcode.groupBy(*BARCODE_VISIT_KEY).agg(*aggregates)


def credit_visits(
    visits: DataFrame, lines: DataFrame, transfers: DataFrame
) -> DataFrame:
    """Attribute the barcode visits that match a ticket line, with one row per resolution result.

    Transfers are deduplicated, and whole-ticket transfers are joined only to seats without a
    borrower. The row count for a frequently transferred ticket therefore grows with the sum of the
    two transfer types rather than their product.
    """
    borrowers = _select_borrowers(transfers).distinct()
    new_owners = (
        _select_new_owners(transfers).distinct().toDF("unlent_line", "new_owner_fan_id")
    )
    unlent_line = F.when(F.isnull("borrower_fan_id"), F.col("ticket_line_id"))

    joined = join_ticket_lines(visits, lines)
    joined = balanced_join(joined, borrowers, SEAT, hot=NO_HOT_KEYS, fans_out=True)
    joined = joined.withColumn("unlent_line", unlent_line)
    joined = balanced_join(
        joined, new_owners, ["unlent_line"], hot=NO_HOT_KEYS, fans_out=True
    )
    return joined.select(*visits.columns, *_resolution_columns())


def join_ticket_lines(visits: DataFrame, lines: DataFrame) -> DataFrame:
    """Inner join barcode visits to ticket lines on barcode, adding the line id and purchaser."""
    return balanced_join(
        visits,
        _select_scannable_tickets(lines),
        BARCODE_KEY,
        "inner",
        hot=NO_HOT_KEYS,
        fans_out=True,
    )


def select_visits_by_role(
    credited_visits: DataFrame, role: str = "attendee_fan_id"
) -> DataFrame:
    """Select ``fan_id, product_id`` for each row's attendee or purchaser, without deduplicating."""
    return credited_visits.filter(F.isnotnull(role)).select(
        F.col(role).alias("fan_id"), "product_id"
    )


def fan_attendance(credited_visits: DataFrame) -> DataFrame:
    """Return distinct attendee and product pairs from credited visits or resolved scans."""
    return select_visits_by_role(credited_visits).distinct()


def _resolve(
    scans: DataFrame, lines: DataFrame, transfers: DataFrame, fans_out: bool
) -> DataFrame:
    tickets = _select_scannable_tickets(lines)
    hot_barcodes = find_hot_keys(scans, BARCODE_KEY)
    hot_lines = hot_barcodes.carried_to(tickets, LINE_KEY)

    join = partial(balanced_join, fans_out=fans_out, row_id=["scan_id"])
    joined = join(scans, tickets, BARCODE_KEY, hot=hot_barcodes, right_row_id=LINE_KEY)
    joined = join(joined, _select_borrowers(transfers), SEAT, hot=hot_lines)
    joined = join(joined, _select_new_owners(transfers), LINE_KEY, hot=hot_lines)
    return joined.select(*scans.columns, *_resolution_columns())


def _select_scannable_tickets(lines: DataFrame) -> DataFrame:
    scannable = lines.filter(F.isnotnull("ticket_identifier"))
    return scannable.select("ticket_identifier", "ticket_line_id", "purchaser_fan_id")


def _select_borrowers(transfers: DataFrame) -> DataFrame:
    seat_shares = transfers.filter(F.isnotnull("product_id"))
    return seat_shares.select(*SEAT, F.col("to_fan_id").alias("borrower_fan_id"))


def _select_new_owners(transfers: DataFrame) -> DataFrame:
    whole_transfers = transfers.filter(F.isnull("product_id"))
    return whole_transfers.select(
        *LINE_KEY, F.col("to_fan_id").alias("new_owner_fan_id")
    )


def _resolution_columns() -> list[Column | str]:
    attendee = F.coalesce("borrower_fan_id", "new_owner_fan_id", "purchaser_fan_id")
    resolution = (
        F.when(F.isnotnull("borrower_fan_id"), SEAT_SHARE)
        .when(F.isnotnull("new_owner_fan_id"), TRANSFER)
        .when(F.isnotnull("ticket_line_id"), PURCHASER)
        .when(F.isnotnull("ticket_identifier"), ORPHAN_IDENTIFIER)
        .otherwise(NO_IDENTIFIER)
    )
    return [
        "ticket_line_id",
        "purchaser_fan_id",
        attendee.alias("attendee_fan_id"),
        resolution.alias("resolution"),
    ]
