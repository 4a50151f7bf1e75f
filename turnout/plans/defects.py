"""Jobs that inject known data quality defects into a dataset to measure their impact."""

from pyspark.sql import DataFrame, SparkSession

from turnout.functions.draws import DEFAULT_SEED
from turnout.operators import audits, injection
from turnout.plans.season import Season
from turnout.sources.scratch import create_scratch_dir
from turnout.sources.versions import publish_tables


def inject_nulls(
    spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Null out barcodes, statuses and order references at known rates, keeping the originals."""
    return injection.compare_injected_nulls(Season.read(spark, data_dir), seed)


def scramble_timestamps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render payment timestamps as strings in seven inconsistent formats to test parsers."""
    scrambled = injection.scramble_payment_dates(Season.read(spark, data_dir).payments)
    return scrambled.select(
        "transaction_id", "payment_at", "encoding", "scrambled_date"
    )


def inject_label_variants(
    spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Assign each line a random spelling variant of its category, keeping the true category."""
    relabelled = injection.inject_label_variants(
        Season.read(spark, data_dir).lines, seed=seed
    )
    return relabelled.select("ticket_line_id", "category", "variant_label")


def inject_transfers(
    spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Generate whole-ticket transfers to other fans for a known fraction of match tickets."""
    season = Season.read(spark, data_dir)
    guest_pool = injection.build_guest_pool(season.fans, season.lines, season.products)
    return injection.inject_transfers(
        season.lines, season.products, guest_pool, seed=seed
    )


def inject_seat_shares(
    spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Generate single-fixture transfers for an exact fraction of season seats at each fixture."""
    season = Season.read(spark, data_dir)
    guest_pool = injection.build_guest_pool(season.fans, season.lines, season.products)
    return injection.inject_seat_shares(
        season.lines, season.products, guest_pool, seed=seed
    )


def merge_shared_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate turnstile misattribution by also recording a lent seat as a visit by its lender."""
    season = Season.read(spark, data_dir)
    return injection.merge_shared_visits(season.visits, season.transfers)


def inject_ancillaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add parking and voucher products per match to expose reports that filter by product name."""
    return injection.inject_ancillaries(Season.read(spark, data_dir).products)


def degrade_estate(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Write a copy of the dataset with all defects injected and audit it against the original."""
    original = Season.read(spark, data_dir)
    output = output or create_scratch_dir(spark, "degraded")
    degraded_dir = publish_tables(
        spark, output, injection.build_degraded_tables(original, seed)
    )
    degraded = Season.read(spark, degraded_dir)
    return audits.compare_reports(
        audits.defect_report(original), audits.defect_report(degraded)
    )
