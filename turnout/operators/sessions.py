"""Sessionize purchases and compute spend in the first hour after entry.

Spans and entry times can be merged with earlier results, so a streaming job can process
late-arriving events without reprocessing the raw data.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from turnout.functions.times import floor_time, parse_time, seconds_between
from turnout.operators.resolution import (
    FAN_VISIT_KEY,
    aggregate_barcode_visits,
    credit_visits,
)
from turnout.operators.spend import (
    extract_purchases,
    filter_known_fans,
    purchase_aggregates,
    purchase_rollup_aggregates,
)
from turnout.scaling.joins import balanced_join

SESSION_GAP_SECONDS = 20 * 60
FIRST_HOUR_SECONDS = 60 * 60


def aggregate_purchase_spans(
    cashless: DataFrame, fans: DataFrame, gap_seconds: int = SESSION_GAP_SECONDS
) -> DataFrame:
    """Pre-aggregate each known fan's purchases into time buckets of ``gap_seconds``.

    Purchases in one bucket always belong to the same session. Even the busiest account has at most
    one row per bucket, which keeps the per-fan window partitions small.
    """
    spans = (
        extract_purchases(cashless, timed=True)
        .filter(F.isnotnull("bought_at"))
        .groupBy("fan_id", floor_time(F.col("bought_at"), gap_seconds).alias("stretch"))
        .agg(
            F.min("bought_at").alias("started_at"),
            F.max("bought_at").alias("ended_at"),
            *purchase_aggregates(),
        )
    )
    return filter_known_fans(spans.drop("stretch"), fans)


def assign_sessions(
    spans: DataFrame, gap_seconds: int = SESSION_GAP_SECONDS
) -> DataFrame:
    """Assign each span, or previously computed session, to a session keyed by ``session_start``."""
    fan_window = Window.partitionBy("fan_id").orderBy("started_at", "ended_at")
    max_previous_end = F.max("ended_at").over(
        fan_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    idle_seconds = seconds_between(max_previous_end, F.col("started_at"))
    new_session_start = F.when(
        F.coalesce(idle_seconds > gap_seconds, F.lit(True)), F.col("started_at")
    )
    return (
        spans.withColumn("opening", new_session_start)
        .withColumn("session_start", F.max("opening").over(fan_window))
        .drop("opening")
    )


def merge_sessions(assigned_spans: DataFrame) -> DataFrame:
    """Aggregate the output of ``assign_sessions`` to one row per session."""
    return assigned_spans.groupBy(
        "fan_id", F.col("session_start").alias("started_at")
    ).agg(F.max("ended_at").alias("ended_at"), *purchase_rollup_aggregates())


def get_entry_times(
    scans: DataFrame, lines: DataFrame, transfers: DataFrame
) -> DataFrame:
    """Return ``fan_id, product_id, entered_at``, each resolved attendee's first valid scan time."""
    first_scan_time = F.min(parse_time(F.col("scanned_at"))).alias("entered_at")
    visits = aggregate_barcode_visits(
        scans.filter(F.isnotnull("product_id")), first_scan_time
    )
    credited_visits = credit_visits(
        visits.filter(F.isnotnull("entered_at")), lines, transfers
    )
    attendee_visits = credited_visits.filter(F.isnotnull("attendee_fan_id"))
    return get_earliest_entries(
        attendee_visits.withColumnRenamed("attendee_fan_id", "fan_id")
    )


def get_earliest_entries(entries: DataFrame) -> DataFrame:
    """Return the earliest ``entered_at`` for each fan and product."""
    return entries.groupBy(*FAN_VISIT_KEY).agg(F.min("entered_at").alias("entered_at"))


def get_timestamped_purchases(cashless: DataFrame) -> DataFrame:
    """Return purchases with non-null ``fan_id``, ``product_id`` and ``bought_at``."""
    return extract_purchases(cashless, timed=True).dropna()


def compute_spend_after_entry(
    entries: DataFrame,
    purchases: DataFrame,
    fans: DataFrame,
    within_seconds: int = FIRST_HOUR_SECONDS,
) -> DataFrame:
    """Return each entry with the totals a known fan spent up to ``within_seconds`` after it.

    ``purchases`` is the output of ``get_timestamped_purchases``.
    """
    in_time_range = seconds_between(F.col("entered_at"), F.col("bought_at")).between(
        0, within_seconds
    )
    spend_totals = (
        balanced_join(purchases, entries, FAN_VISIT_KEY, "inner")
        .filter(in_time_range)
        .groupBy(*FAN_VISIT_KEY)
        .agg(F.min("bought_at").alias("first_purchase_at"), *purchase_aggregates())
    )
    visits = entries.join(filter_known_fans(spend_totals, fans), FAN_VISIT_KEY, "left")
    return visits.fillna(0, ["purchases", "spend_cents"])
