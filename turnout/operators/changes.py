"""Change data capture (CDC) for ticket lines and scans, and the resulting changes to visits."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from turnout.frames import latest_per_key, union_all
from turnout.functions.measures import sum_or_zero
from turnout.operators.resolution import (
    BARCODE_KEY,
    FAN_VISIT_KEY,
    LINE_KEY,
    aggregate_barcode_visits,
    credit_visits,
)
from turnout.scaling.joins import join_group_results, balanced_join
from turnout.sources.schemas import SCHEMAS

UPSERT = "upsert"
DELETE = "delete"
ADDED = "added"
REMOVED = "removed"

# Ordering columns that determine the latest change to a line.
CHANGE_ORDER = ["changed_at", "change_id"]


def filter_valid_changes(changes: DataFrame) -> DataFrame:
    """Return the upserts and deletes that have a ticket line id."""
    return changes.filter(_rejection_reason().isNull())


def find_invalid_changes(changes: DataFrame) -> DataFrame:
    """Return the invalid changes, deduplicated, with a rejection ``reason``."""
    return (
        changes.withColumn("reason", _rejection_reason())
        .filter(F.isnotnull("reason"))
        .distinct()
    )


def get_latest_changes(changes: DataFrame) -> DataFrame:
    """Return the latest valid change for each line."""
    return latest_per_key(filter_valid_changes(changes), LINE_KEY, CHANGE_ORDER)


def drop_deleted_lines(latest_versions: DataFrame) -> DataFrame:
    """Return the lines whose latest version is not a delete, with their ``last_change_id`` if any."""
    return latest_versions.filter(~F.col("change_type").eqNullSafe(DELETE)).select(
        *SCHEMAS["ticket_line"].names, F.col("change_id").alias("last_change_id")
    )


def compute_barcode_credits(
    scans: DataFrame, lines: DataFrame, transfers: DataFrame
) -> DataFrame:
    """Return ``ticket_identifier, fan_id, product_id`` for the visits credited through each barcode.

    A barcode's credits depend only on its own scans and lines, so they can be recomputed
    independently of other barcodes.
    """
    credits = credit_visits(aggregate_barcode_visits(scans), lines, transfers)
    fan_credits = credits.select(
        *BARCODE_KEY, F.col("attendee_fan_id").alias("fan_id"), "product_id"
    )
    return fan_credits.filter(F.isnotnull("fan_id")).distinct()


def find_affected_barcodes(
    existing: DataFrame, replacements: DataFrame, key_col: str, value_col: str
) -> DataFrame:
    """Return the old and new barcodes of rows where a replacement changes the barcode or ``value_col``.

    A delete is represented as a replacement with a null barcode.
    """
    tracked_fields = F.struct(*BARCODE_KEY, value_col)
    comparison = replacements.select(key_col, tracked_fields.alias("new")).join(
        existing.select(key_col, tracked_fields.alias("old")), key_col, "left"
    )
    barcodes = F.array("old.ticket_identifier", "new.ticket_identifier")
    return (
        comparison.filter(~F.col("old").eqNullSafe(F.col("new")))
        .select(F.explode(barcodes).alias("ticket_identifier"))
        .dropna()
    )


def get_line_replacements(changes: DataFrame) -> DataFrame:
    """Return the new barcode and purchaser of each changed line; deletes have a null barcode."""
    barcode = F.when(F.col("change_type") == UPSERT, F.col("ticket_identifier"))
    return get_latest_changes(changes).select(
        *LINE_KEY, barcode.alias("ticket_identifier"), "purchaser_fan_id"
    )


def filter_by_barcodes(df: DataFrame, barcodes: DataFrame) -> DataFrame:
    """Return the rows whose barcode is in ``barcodes``, which must be distinct."""
    return balanced_join(df, barcodes, BARCODE_KEY, "left_semi")


def get_current_rows(
    existing: DataFrame, replacements: DataFrame, key_col: str, barcodes: DataFrame
) -> DataFrame:
    """Return the rows for the given barcodes after applying the replacements."""
    matching_rows = filter_by_barcodes(existing.select(*replacements.columns), barcodes)
    unchanged_rows = matching_rows.join(replacements, key_col, "anti")
    return unchanged_rows.unionByName(filter_by_barcodes(replacements, barcodes))


def compute_credit_deltas(old_credits: DataFrame, new_credits: DataFrame) -> DataFrame:
    """Return the credits found in only one input, with a ``shift`` of 1 if new and -1 if old."""
    signed_credits = union_all(
        [
            new_credits.withColumn("shift", F.lit(1)),
            old_credits.withColumn("shift", F.lit(-1)),
        ]
    )
    deltas = signed_credits.groupBy(*new_credits.columns).agg(
        F.sum("shift").alias("shift")
    )
    return deltas.filter(F.col("shift") != 0)


def compute_visit_changes(credits: DataFrame, deltas: DataFrame) -> DataFrame:
    """Return the visits that are ``added`` or ``removed`` by applying deltas to the stored credits.

    Visits are reference counted: a visit exists as long as at least one barcode credits it.
    """
    affected_visits = deltas.select(*FAN_VISIT_KEY).distinct()
    existing_credits = join_group_results(
        credits, affected_visits, FAN_VISIT_KEY
    ).withColumn("held", F.lit(1))
    count_before = sum_or_zero("held")
    count_after = sum_or_zero("held") + sum_or_zero("shift")
    change_type = (
        F.when(count_before == 0, ADDED)
        .when(count_after == 0, REMOVED)
        .alias("change_type")
    )
    return (
        union_all([existing_credits, deltas])
        .groupBy(*FAN_VISIT_KEY)
        .agg(change_type)
        .dropna(subset=["change_type"])
    )


def _rejection_reason() -> Column:
    is_known_type = F.coalesce(F.col("change_type").isin(UPSERT, DELETE), F.lit(False))
    return F.when(F.isnull("ticket_line_id"), "no_line_id").when(
        ~is_known_type, "unknown_type"
    )
