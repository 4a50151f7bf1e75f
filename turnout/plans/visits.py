"""Jobs that resolve scans to attendees and report on the resulting attendance."""

from pyspark.sql import DataFrame, SparkSession

from turnout.operators import (
    attendance,
    chains,
    custody,
    entries,
    histories,
    resolution,
    sketches,
)
from turnout.plans.season import Season


def resolve_scans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute each scan to the fan who used the ticket, keeping and flagging unresolved scans."""
    season = Season.read(spark, data_dir)
    return resolution.resolve_scans(season.scans, season.lines, season.transfers)


def resolve_scans_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each scan to exactly one outcome, using the latest record when several match."""
    season = Season.read(spark, data_dir)
    return resolution.resolve_scans_latest(season.scans, season.lines, season.transfers)


def resolution_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the resolved scans by outcome, most frequent first."""
    counts_df = resolution.count_by_resolution(resolve_scans(spark, data_dir))
    return counts_df.orderBy(["scans", "resolution"], ascending=[False, True])


def fan_attendance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per fan and fixture attended, the grain that all segments use."""
    return Season.read(spark, data_dir).attendance


def scan_fanout_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the scans that fan out on duplicate barcodes or transfers, with attendee counts."""
    season = Season.read(spark, data_dir)
    return entries.find_fanout_scans(season.scans, season.lines, season.transfers)


def invalid_entry_scans(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the scans of tickets that were not valid for entry, each with the reason."""
    season = Season.read(spark, data_dir)
    return entries.find_invalid_entries(season.scans, season.lines, season.products)


def fixture_attendance_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile raw and resolved scan counts per fixture, and report the attendees identified."""
    season = Season.read(spark, data_dir)
    return attendance.reconcile_fixtures(
        season.scans, season.lines, season.transfers, season.products
    )


def fixture_no_shows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate bounds on each fixture's unused tickets, allowing for scans with no barcode."""
    season = Season.read(spark, data_dir)
    return attendance.estimate_no_shows(season.scans, season.lines, season.products)


def misattributed_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the fans whose history is wrong if every visit is attributed to the purchaser."""
    return attendance.find_misattributed_fans(
        Season.read(spark, data_dir).at_matches.credits
    )


def season_seat_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each season seat's usage: used by its purchaser, lent, transferred or unused."""
    season = Season.read(spark, data_dir)
    credits_df = season.at_matches.replacing(ticket_line=season.season_lines).credits
    return attendance.summarize_seat_usage(
        season.season_lines, credits_df, season.fixtures.count()
    )


def guest_prospects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find season-ticket prospects: non-holders who attend on other fans' tickets."""
    season = Season.read(spark, data_dir)
    return attendance.find_guest_prospects(season.at_matches.credits, season.holders)


def attendance_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute retention over the season for each fixture's cohort of first-time attendees."""
    season = Season.read(spark, data_dir)
    return histories.compute_cohort_retention(season.visits, season.fixtures)


def approx_rolling_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct attendees per fixture, over the last four fixtures and season to date."""
    season = Season.read(spark, data_dir)
    return sketches.estimate_rolling_reach(season.at_matches.visits, season.fixtures)


def seat_holder_at_kickoff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each ticket's holder as of each kick-off, and whether the ticket was scanned."""
    season = Season.read(spark, data_dir)
    return custody.get_holders_at_kickoff(
        season.lines, season.transfers, season.scans, season.products
    )


def ticket_custody_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each ticket's ownership history, with validity periods, from whole-ticket transfers."""
    season = Season.read(spark, data_dir)
    return custody.build_custody_history(season.lines, season.transfers)


def transfer_chain_holder(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each ticket's transfer chain to its final holder, and count off-chain transfers."""
    season = Season.read(spark, data_dir)
    return chains.resolve_transfer_chains(season.lines, season.transfers)
