"""Aggregate ticket sales, attendance and cashless spend into one record per fan."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from turnout.operators.catalogue import SEASON_TICKET
from turnout.operators.sales import sum_cents_for_status
from turnout.operators.spend import extract_purchases
from turnout.scaling.joins import balanced_join
from turnout.scaling.windows import look_back
from turnout.sources.scratch import materialize


def build_season_records(
    fans: DataFrame,
    clean_lines: DataFrame,
    match_visits: DataFrame,
    cashless: DataFrame,
) -> DataFrame:
    """Return every CRM account with its tickets, actual attendance, spend and season value.

    Each source is aggregated to one row per fan first, so the joins are one-to-one.
    """
    ticket_totals = clean_lines.groupBy(F.col("purchaser_fan_id").alias("fan_id")).agg(
        F.bool_or(F.col("product_type") == SEASON_TICKET).alias("is_holder"),
        F.count("*").alias("tickets_bought"),
        sum_cents_for_status("live").alias("live_cents"),
        sum_cents_for_status("unclassified").alias("unclassified_cents"),
    )
    attendance = match_visits.groupBy("fan_id").agg(
        F.count_distinct("product_id").alias("fixtures_attended")
    )
    cashless_spend = (
        extract_purchases(cashless)
        .groupBy("fan_id")
        .agg(F.sum("value_cents").alias("cashless_cents"))
    )
    return (
        fans.select("fan_id")
        .join(ticket_totals, "fan_id", "left")
        .join(attendance, "fan_id", "left")
        .join(cashless_spend, "fan_id", "left")
        .fillna(0)
        .fillna(False)
        .withColumn("season_value_cents", F.col("live_cents") + F.col("cashless_cents"))
    )


def with_value_rank(records: DataFrame) -> DataFrame:
    """Add ``value_rank``: 1 plus the number of fans with a greater season value.

    Only the distinct values are sorted, one range at a time, so no single task sorts all fans.
    """
    value_col = "season_value_cents"
    records = materialize(records)
    value_counts = (
        records.groupBy(value_col)
        .count()
        .withColumn("descending", F.bitwise_not(value_col))
    )
    ranks = look_back(
        value_counts, [], ["descending"], totals={"at_least": F.col("count")}
    ).select(value_col, (F.col("at_least") - F.col("count") + 1).alias("value_rank"))
    return balanced_join(records, ranks, [value_col], "inner").select(
        *records.columns, "value_rank"
    )
