"""Jobs that analyse fan spend inside the stadium."""

from pyspark.sql import DataFrame, SparkSession

from turnout.operators import attendance, revenue, sketches, spend
from turnout.plans.season import Season


def attribute_cashless(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute each till event to a fan, keeping and flagging unmatched events."""
    season = Season.read(spark, data_dir)
    return spend.attribute_cashless(season.cashless, season.fans)


def repeated_till_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """List duplicate till events that were resent under a new id and so inflate spend."""
    return spend.repeated_till_events(Season.read(spark, data_dir).cashless)


def spend_per_fan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate spend per fan, with an unattributed remainder so that revenue still reconciles."""
    season = Season.read(spark, data_dir)
    return spend.aggregate_spend_per_fan(season.cashless, season.fans)


def spend_without_attendance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find fans who made a purchase at a fixture but have no scan attributed to them there."""
    season = Season.read(spark, data_dir)
    visit_spend_df = spend.aggregate_spend_per_visit(
        season.cashless, season.fans, season.products
    )
    return spend.find_spend_without_attendance(
        visit_spend_df, season.at_matches.visits, season.holders, season.window
    )


def top_spenders_by_fixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the top ten spenders per fixture, flagging whether a scan is attributed to each."""
    season = Season.read(spark, data_dir)
    visit_spend_df = spend.aggregate_spend_per_visit(
        season.cashless, season.fans, season.products
    )
    top_spenders_df = spend.rank_top_spenders(visit_spend_df)
    return attendance.mark_attended(
        top_spenders_df, season.scans, season.lines, season.transfers
    )


def fixture_revenue_statement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each fixture's ticket, ancillary and till revenue, exact to the cent."""
    season = Season.read(spark, data_dir)
    return revenue.build_revenue_statement(
        season.products, season.lines, season.cashless, season.fans
    )


def matchday_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate entries and till sales by time relative to kick-off, for staffing gates and bars."""
    season = Season.read(spark, data_dir)
    return spend.build_matchday_curve(season.scans, season.cashless, season.products)


def approx_spend_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate purchase value quantiles per fixture, for attributable and unattributable spend."""
    return sketches.estimate_spend_quantiles(Season.read(spark, data_dir).cashless)
