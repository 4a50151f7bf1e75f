"""Renewal campaign jobs that identify lapsed season ticket holders and measure segment accuracy."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from turnout.frames import union_all
from turnout.functions.draws import DEFAULT_SEED
from turnout.models import mixture, propensity
from turnout.operators import accounts, histories, segments
from turnout.operators.catalogue import LAPSE_WINDOW
from turnout.plans.season import Season
from turnout.sources.scratch import materialize, create_scratch_dir
from turnout.sources.versions import publish_and_read


def season_holders(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each season ticket with its holder, regardless of status."""
    seats_df = Season.read(spark, data_dir).seats
    return seats_df.select("fan_id", "ticket_line_id", "ticket_identifier")


def naive_attendance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the recent fixtures at which each holder's season ticket was scanned, by anyone."""
    season = Season.read(spark, data_dir)
    visits_df = season.in_window.naive_visits
    return segments.count_fixtures_per_holder(
        season.seats, season.window, fixtures_attended=visits_df
    )


def resolved_attendance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the recent fixtures that each holder attended in person, on any ticket."""
    season = Season.read(spark, data_dir)
    visits_df = season.in_window.visits
    return segments.count_fixtures_per_holder(
        season.seats, season.window, fixtures_attended=visits_df
    )


def compare_segments(
    spark: SparkSession, data_dir: str, window: int = LAPSE_WINDOW
) -> DataFrame:
    """Return every holder with lapsed flags based on naive and resolved attendance."""
    return Season.read(spark, data_dir).with_window(window).compared


def segment_impact(
    spark: SparkSession, data_dir: str, window: int = LAPSE_WINDOW
) -> DataFrame:
    """Count the lapsed holders that a naive query misses because somebody else used their seat."""
    return segments.segment_impact(compare_segments(spark, data_dir, window))


def unattributable_in_window(
    spark: SparkSession, data_dir: str, window: int = LAPSE_WINDOW
) -> DataFrame:
    """Count scans in the lapse window that cannot be attributed because no barcode was captured."""
    season = Season.read(spark, data_dir).with_window(window)
    return segments.count_unattributable_scans(season.in_window.scans, season.window)


def segment_error_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quantify segment false positives and negatives in holders, season revenue and renewals."""
    season = Season.read(spark, data_dir)
    return segments.build_error_matrix(
        season.compared, season.seats, season.table("renewal_outcome")
    )


def segment_after_account_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the lapsed segment per master account, so visits under a duplicate account count."""
    season = Season.read(spark, data_dir)
    master_accounts_df = accounts.master_accounts(season.fans)
    visits_df = season.in_window.visits
    return segments.segment_by_master_account(
        season.seats, visits_df, master_accounts_df, season.window
    )


def rolling_lapsed_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute segment sizes and newly lapsed and reactivated holders as of each fixture."""
    season = Season.read(spark, data_dir)
    return histories.compute_rolling_segments(
        season.compared_histories, season.fixtures
    )


def window_size_sensitivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the segment and the naive method's error for window sizes up to the whole season."""
    season = Season.read(spark, data_dir)
    return histories.compute_segments_by_window_size(
        season.compared_histories, season.fixtures
    )


def holder_absence_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each holder's resolved visits, last visit, and longest and current absence streaks."""
    season = Season.read(spark, data_dir)
    return histories.compute_absence_streaks(season.histories, season.fixtures)


def identifier_loss_sensitivity(
    spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Count the active holders who would be misclassified as lapsed at higher barcode loss rates."""
    season = Season.read(spark, data_dir)
    return segments.simulate_loss_sensitivity(
        season.holders,
        season.in_window.scans,
        season.lines,
        season.transfers,
        seed=seed,
    )


def campaign_control_sample(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    seed: int = DEFAULT_SEED,
    window: int = LAPSE_WINDOW,
) -> DataFrame:
    """Export the lapsed holders with their email, holding out a random 10% as a control group.

    The arms are stored as two tables, ``contact`` and ``control``, replacing the previous export.
    """
    season = Season.read(spark, data_dir).with_window(window)
    audience_df = materialize(
        segments.build_campaign_audience(season.compared, season.fans, seed=seed)
    )
    arm_tables = {
        arm: audience_df.filter(F.col("arm") == arm) for arm in ("contact", "control")
    }
    published_tables = publish_and_read(
        spark, output or create_scratch_dir(spark, "campaign"), arm_tables
    )
    return union_all(published_tables.values())


def renewal_risk_model(
    spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Train a non-renewal model on resolved attendance and score every holder's risk."""
    season = Season.read(spark, data_dir)
    return propensity.renewal_risk(
        season.histories, season.table("renewal_outcome"), seed=seed
    )


def holder_attendance_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each holder's attendance at each of the last four fixtures from earlier fixtures."""
    season = Season.read(spark, data_dir)
    return propensity.attendance_forecast(season.histories, season.fixtures)


def holder_attendance_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster holders into committed and drifting, and return each one's probability of drifting."""
    season = Season.read(spark, data_dir)
    return mixture.score_drifting_holders(season.histories, season.fixtures.count())
