"""Detect scans that need review: join fan-out, invalid entries and repeated scans."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from turnout.frames import with_expensive_columns
from turnout.functions.labels import CANCELLED_STATUS
from turnout.functions.times import parse_time, seconds_between
from turnout.operators.catalogue import SEASON_TICKET
from turnout.operators.resolution import (
    BARCODE_KEY,
    BARCODE_VISIT_KEY,
    LINE_KEY,
    SEAT,
    aggregate_barcode_visits,
    credit_visits,
    join_ticket_lines,
)
from turnout.scaling.hot_keys import NO_HOT_KEYS
from turnout.scaling.joins import join_group_results, balanced_join
from turnout.scaling.windows import look_back
from turnout.sources.scratch import materialize

REPEAT_WINDOW_SECONDS = 900


def find_fanout_scans(
    scans: DataFrame, lines: DataFrame, transfers: DataFrame
) -> DataFrame:
    """Return the scans that resolve to multiple rows, with their line and attendee counts.

    Row counts are derived by multiplying transfer counts, so the fan-out is never materialized.
    """
    transfer_counts = transfers.groupBy(*SEAT).agg(F.count("*").alias("shares"))
    whole_transfer_counts = transfer_counts.filter(F.isnull("product_id")).select(
        *LINE_KEY, F.col("shares").alias("wholes")
    )
    rows_per_line = F.coalesce("shares", F.lit(1)) * F.coalesce("wholes", F.lit(1))
    fanout_visits = materialize(
        join_ticket_lines(aggregate_barcode_visits(scans), lines)
        .join(transfer_counts, SEAT, "left")
        .join(whole_transfer_counts, LINE_KEY, "left")
        .groupBy(*BARCODE_VISIT_KEY)
        .agg(
            F.sum(rows_per_line).alias("resolved_rows"),
            F.count("*").alias("matching_lines"),
        )
        .filter(F.col("resolved_rows") > 1)
    )
    fanout_stats = (
        credit_visits(fanout_visits, lines, transfers)
        .groupBy(*fanout_visits.columns)
        .agg(F.count_distinct("attendee_fan_id").alias("attendees"))
    )
    fanout_scans = join_group_results(
        scans.select("scan_id", *BARCODE_VISIT_KEY), fanout_stats, BARCODE_VISIT_KEY
    )
    return fanout_scans.drop("ticket_identifier")


def find_invalid_entries(
    scans: DataFrame, lines: DataFrame, products: DataFrame
) -> DataFrame:
    """Return the scans where every matching line is cancelled or for an unknown or different product.

    Lines are first aggregated to one row per barcode, holding the catalogue products that the
    barcode is valid for and its latest line, which determines the reported ``fault``.
    """
    line_fault = F.when(F.col("status") == CANCELLED_STATUS, "cancelled").when(
        F.isnull("product_type"), "unknown_product"
    )
    is_valid = line_fault.isNull()
    barcodes = (
        balanced_join(
            lines.select("ticket_identifier", "ticket_line_id", "product_id", "status"),
            products.select("product_id", "product_type"),
            ["product_id"],
            hot=NO_HOT_KEYS,
        )
        .groupBy(*BARCODE_KEY)
        .agg(
            F.bool_or(is_valid & (F.col("product_type") == SEASON_TICKET)).alias(
                "admits_to_all"
            ),
            F.collect_set(F.when(is_valid, F.col("product_id"))).alias("admits_to"),
            F.max(F.struct(*SEAT, line_fault.alias("fault"))).alias("newest"),
        )
        .filter(~F.col("admits_to_all"))
    )
    # A scan with a null product_id cannot be a product mismatch, so any valid line admits it.
    is_admitted = F.when(F.isnull("product_id"), F.size("admits_to") > 0).otherwise(
        F.array_contains("admits_to", F.col("product_id"))
    )
    return (
        balanced_join(
            scans.select("scan_id", *BARCODE_VISIT_KEY), barcodes, BARCODE_KEY, "inner"
        )
        .filter(~is_admitted)
        .select(
            "scan_id",
            "product_id",
            "newest.ticket_line_id",
            F.col("newest.product_id").alias("ticket_product_id"),
            F.coalesce("newest.fault", F.lit("wrong_product")).alias("fault"),
        )
    )


def filter_comparable_scans(scans: DataFrame) -> DataFrame:
    """Return the scans eligible for repeat detection: those with a product, barcode and ``scan_time``."""
    complete_scans = scans.filter(
        F.isnotnull("product_id") & (F.col("ticket_identifier") != "")
    )
    parsed_scans = with_expensive_columns(
        complete_scans, scan_time=parse_time(F.col("scanned_at"))
    )
    return parsed_scans.filter(F.isnotnull("scan_time")).drop("scanned_at")


def find_repeated_scans(
    comparable_scans: DataFrame, within_seconds: int = REPEAT_WINDOW_SECONDS
) -> DataFrame:
    """Return the scans within ``within_seconds`` of the previous scan of the same barcode and product.

    Expects the output of ``filter_comparable_scans``.
    """
    scan_fields = F.struct("scan_id", "scan_time", "gate")
    with_previous = look_back(
        comparable_scans,
        BARCODE_VISIT_KEY,
        ["scan_time", "scan_id"],
        previous={"last": scan_fields},
    )
    return with_previous.select(
        "scan_id",
        "product_id",
        "ticket_identifier",
        "scan_time",
        F.col("last.scan_id").alias("previous_scan_id"),
        seconds_between(F.col("last.scan_time"), F.col("scan_time")).alias(
            "gap_seconds"
        ),
        F.coalesce(F.col("gate") == F.col("last.gate"), F.lit(False)).alias(
            "same_gate"
        ),
    ).filter(F.col("gap_seconds") <= within_seconds)
