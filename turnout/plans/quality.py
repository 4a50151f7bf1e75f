"""Data quality jobs for the raw tables."""

from pyspark.sql import DataFrame, SparkSession

from turnout.frames import sort_small_report
from turnout.functions.draws import DEFAULT_SEED
from turnout.operators import audits, capture, integrity, sketches
from turnout.sources.estate import ClubTables
from turnout.sources.schemas import TIME_COLUMNS


def defect_audit_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure all seven known defects in one report, before any cleaning."""
    report_df = audits.defect_report(ClubTables.read(spark, data_dir))
    return sort_small_report(report_df, "check_name", "dimension", "metric")


def audit_scan_identifiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count scans without a barcode, which are real visits that cannot be attributed to a fan."""
    return audits.measure_defect(
        ClubTables.read(spark, data_dir), audits.MISSING_IDENTIFIER
    )


def audit_line_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count ticket lines without a status, which are dropped when filtering on live status."""
    return audits.measure_defect(
        ClubTables.read(spark, data_dir), audits.UNCLASSIFIED_STATUS
    )


def audit_category_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct free-text labels and true categories to measure label fragmentation."""
    return audits.count_distinct_labels(ClubTables.read(spark, data_dir).lines)


def audit_payment_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count payment dates that fail a plain date cast."""
    return audits.measure_defect(
        ClubTables.read(spark, data_dir), audits.UNCASTABLE_DATE
    )


def audit_cashless_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count till events without an order reference, whose revenue cannot be attributed to a fan."""
    return audits.measure_defect(
        ClubTables.read(spark, data_dir), audits.MISSING_ORDER_REFERENCE
    )


def audit_transfers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count whole-ticket and single-fixture transfers, where the purchaser is not the attendee."""
    return audits.count_transfers_by_scope(ClubTables.read(spark, data_dir).transfers)


def sampled_defect_audit(
    spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Estimate the four row-level defect rates from a 10% sample, as a quick first check."""
    return audits.estimate_defect_rates(ClubTables.read(spark, data_dir), seed=seed)


def audit_time_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each table's time encodings, showing which fail a cast and which are recovered."""
    club_tables = ClubTables.read(spark, data_dir)
    return audits.profile_time_encodings(
        {name: club_tables.table(name) for name in TIME_COLUMNS}
    )


def validate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report key and required-field violations, and duplicates that would fan out scan joins."""
    return integrity.build_violation_report(ClubTables.read(spark, data_dir))


def cross_system_link_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing and orphaned foreign keys between the source systems."""
    return integrity.check_referential_integrity(ClubTables.read(spark, data_dir))


def approx_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute row, null and approximate distinct counts for every raw column in one pass."""
    return sketches.profile_columns(ClubTables.read(spark, data_dir).tables())


def capture_loss_by_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure missing and unknown barcodes by fixture, by gate, by both and overall."""
    club_tables = ClubTables.read(spark, data_dir)
    return capture.compute_loss_by_gate(club_tables.scans, club_tables.lines)


def misread_barcode_worklist(spark: SparkSession, data_dir: str) -> DataFrame:
    """List scanned barcodes that match no ticket, with the most likely ticket for each."""
    club_tables = ClubTables.read(spark, data_dir)
    return capture.find_misread_barcodes(club_tables.scans, club_tables.lines)


def capture_outage_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs of consecutive scans without a barcode at a gate, as opposed to isolated losses."""
    return capture.find_outage_runs(ClubTables.read(spark, data_dir).scans)


def approx_frequent_identifiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find barcodes scanned too often for one person, such as staff passes and placeholders."""
    club_tables = ClubTables.read(spark, data_dir)
    return sketches.find_frequent_identifiers(club_tables.scans, club_tables.lines)
