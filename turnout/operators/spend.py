"""Attribute in-stadium spend to fans using the order references on till events.

Purchases are aggregated by the fan id in the order reference first and validated against the CRM
afterwards. This reduces the largest table, including the walk-up account, before the shuffle.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from turnout.frames import union_all, with_expensive_columns
from turnout.functions.measures import sum_or_zero
from turnout.functions.text import referenced_fan
from turnout.functions.times import parse_time, seconds_between
from turnout.operators.catalogue import (
    MATCH,
    filter_rows_by_product_type,
    get_kickoff_times,
)
from turnout.operators.resolution import FAN_VISIT_KEY
from turnout.scaling.hot_keys import find_hot_keys_from_counts
from turnout.scaling.joins import join_group_results, balanced_join
from turnout.sources.scratch import materialize

NUM_TOP_SPENDERS = 10
SLOT_MINUTES = 5


def is_purchase() -> Column:
    """Return whether a till event is a purchase: a valid withdrawal with a non-null value."""
    return (
        (F.col("status") == "V")
        & (F.col("action") == "withdraw")
        & F.isnotnull("value_cents")
    )


def purchase_aggregates() -> list[Column]:
    """Return aggregates for the purchase count and total spend."""
    return [
        F.count("value_cents").alias("purchases"),
        sum_or_zero("value_cents").alias("spend_cents"),
    ]


def purchase_rollup_aggregates() -> list[Column]:
    """Return aggregates that roll up the columns produced by ``purchase_aggregates``."""
    return [sum_or_zero(name).alias(name) for name in ("purchases", "spend_cents")]


def extract_purchases(cashless: DataFrame, timed: bool = False) -> DataFrame:
    """Return ``fan_id, product_id, value_cents`` per purchase, plus ``bought_at`` if ``timed``.

    ``fan_id`` is parsed from the order reference. It may be null and is not yet validated.
    """
    parsed_columns = {"fan_id": referenced_fan(F.col("order_reference"))}
    if timed:
        parsed_columns["bought_at"] = parse_time(F.col("occurred_at"))
    purchases = with_expensive_columns(cashless.filter(is_purchase()), **parsed_columns)
    return purchases.select(*parsed_columns, "product_id", "value_cents")


def filter_known_fans(totals: DataFrame, fans: DataFrame) -> DataFrame:
    """Keep the aggregated rows whose ``fan_id`` exists in the CRM."""
    return totals.join(fans.select("fan_id"), "fan_id", "semi")


def attribute_cashless(
    cashless: DataFrame, fans: DataFrame, carry: Sequence[str] = ()
) -> DataFrame:
    """Attribute each till event to a fan, or record why it is unattributable.

    Columns listed in ``carry`` are passed through to the output.
    """
    passthrough_columns = ["cashless_id", "product_id", *carry]
    events = cashless.select(
        *passthrough_columns,
        F.isnotnull("order_reference").alias("has_reference"),
        referenced_fan(F.col("order_reference")).alias("claimed_fan_id"),
        F.when(is_purchase(), F.col("value_cents")).alias("spend_cents"),
    )
    known_fans = fans.select("fan_id", F.col("fan_id").alias("claimed_fan_id"))
    attribution = (
        F.when(~F.col("has_reference"), "unattributable_no_reference")
        .when(F.isnull("claimed_fan_id"), "unattributable_malformed_reference")
        .when(F.isnull("fan_id"), "unattributable_unknown_fan")
        .otherwise("resolved")
    )
    return balanced_join(
        events, known_fans, ["claimed_fan_id"], row_id=["cashless_id"]
    ).select(
        *passthrough_columns, "fan_id", attribution.alias("attribution"), "spend_cents"
    )


def repeated_till_events(cashless: DataFrame) -> DataFrame:
    """Find till events that duplicate an earlier one in every column except the id.

    Each duplicate is returned with the id of the first occurrence. Events without an order
    reference or a parseable timestamp are excluded, because identical rows may be separate sales.
    """
    content_columns = [name for name in cashless.columns if name != "cashless_id"]
    candidates = _find_duplicate_candidates(
        cashless.filter(F.isnotnull("order_reference")), content_columns
    )
    duplicate_groups = (
        candidates.groupBy(*content_columns)
        .agg(
            F.min("cashless_id").alias("first_cashless_id"),
            F.count("*").alias("copies"),
        )
        .filter(
            F.when(F.col("copies") > 1, parse_time(F.col("occurred_at"))).isNotNull()
        )
    )
    # Duplicates compress to almost nothing, so skew only shows in row counts, not in data size.
    return (
        join_group_results(
            candidates, materialize(duplicate_groups), content_columns, size="copies"
        )
        .filter(F.col("cashless_id") != F.col("first_cashless_id"))
        .select(
            "cashless_id",
            "first_cashless_id",
            "product_id",
            "order_reference",
            F.when(is_purchase(), F.col("value_cents")).alias("overstated_cents"),
        )
    )


def aggregate_spend_per_fan(cashless: DataFrame, fans: DataFrame) -> DataFrame:
    """Aggregate purchases per fan, grouping unattributed purchases under a null ``fan_id``."""
    visit_spend = (
        extract_purchases(cashless, timed=True)
        .groupBy(*FAN_VISIT_KEY)
        .agg(
            *purchase_aggregates(),
            F.min("bought_at").alias("first_purchase_at"),
            F.max("bought_at").alias("last_purchase_at"),
        )
    )
    return (
        visit_spend.join(
            fans.select("fan_id", F.col("fan_id").alias("known_id")), "fan_id", "left"
        )
        .groupBy(F.col("known_id").alias("fan_id"))
        .agg(
            *purchase_rollup_aggregates(),
            F.count_distinct("product_id").alias("fixtures"),
            F.min("first_purchase_at").alias("first_purchase_at"),
            F.max("last_purchase_at").alias("last_purchase_at"),
        )
    )


def aggregate_spend_per_visit(
    cashless: DataFrame, fans: DataFrame, products: DataFrame
) -> DataFrame:
    """Return ``fan_id, product_id, purchases, spend_cents`` for known fans at matches."""
    purchases = extract_purchases(
        filter_rows_by_product_type(cashless, products, MATCH)
    )
    return filter_known_fans(
        purchases.groupBy(*FAN_VISIT_KEY).agg(*purchase_aggregates()), fans
    )


def find_spend_without_attendance(
    visit_spend: DataFrame,
    attendance: DataFrame,
    holders: DataFrame,
    window: Sequence[int],
) -> DataFrame:
    """Return the rows of ``aggregate_spend_per_visit`` that have no matching attendance record.

    ``contradicts_segment`` flags a lapsed holder who made a purchase within the lapse window.
    ``attendance`` contains match visits, so each fan's partition has at most one row per fixture.
    """
    in_window = F.col("product_id").isin(window)
    visits = (
        union_all([visit_spend, attendance.withColumn("came", F.lit(True))])
        .groupBy(*FAN_VISIT_KEY)
        .agg(*purchase_rollup_aggregates(), (F.count("came") > 0).alias("came"))
    )
    is_active = F.bool_or(F.col("came") & in_window).over(Window.partitionBy("fan_id"))
    contradicts_segment = F.isnotnull("is_holder") & ~F.col("is_active") & in_window
    return (
        visits.withColumn("is_active", is_active)
        .filter(~F.col("came"))
        .join(holders.withColumn("is_holder", F.lit(True)), "fan_id", "left")
        .select(*visit_spend.columns, contradicts_segment.alias("contradicts_segment"))
    )


def rank_top_spenders(
    visit_spend: DataFrame, top_n: int = NUM_TOP_SPENDERS
) -> DataFrame:
    """Return the ``top_n`` rows of ``aggregate_spend_per_visit`` per fixture, ranked by spend.

    Spark applies the limit on the rank column ``place`` in each task before the shuffle, so no
    single task has to sort all of a fixture's spenders.
    """
    rank_window = Window.partitionBy("product_id").orderBy(
        F.desc("spend_cents"), "fan_id"
    )
    return (
        visit_spend.withColumn("place", F.row_number().over(rank_window))
        .filter(F.col("place") <= top_n)
        .select("product_id", "place", "fan_id", "purchases", "spend_cents")
    )


def build_matchday_curve(
    scans: DataFrame,
    cashless: DataFrame,
    products: DataFrame,
    slot_minutes: int = SLOT_MINUTES,
) -> DataFrame:
    """Aggregate scans and purchases per fixture and time slot relative to kick-off.

    Events with an unparseable timestamp are grouped into a null slot.
    """
    events = union_all(
        [
            scans.select("product_id", F.col("scanned_at").alias("raw_time")),
            cashless.filter(is_purchase()).select(
                "product_id", F.col("occurred_at").alias("raw_time"), "value_cents"
            ),
        ]
    )
    elapsed_seconds = seconds_between(F.col("kickoff"), parse_time(F.col("raw_time")))
    slot = F.floor(elapsed_seconds / (60 * slot_minutes)) * slot_minutes
    slot_totals = (
        events.join(get_kickoff_times(products), "product_id")
        .groupBy("product_id", slot.alias("slot_minute"))
        .agg(F.count_if(F.isnull("value_cents")).alias("scans"), *purchase_aggregates())
    )
    timestamped_scans = F.when(F.isnotnull("slot_minute"), F.col("scans"))
    cumulative_scans = F.sum(timestamped_scans).over(
        Window.partitionBy("product_id").orderBy("slot_minute")
    )
    return slot_totals.select(
        "product_id",
        "slot_minute",
        "scans",
        cumulative_scans.alias("scans_so_far"),
        "purchases",
        "spend_cents",
    )


def _find_duplicate_candidates(
    events: DataFrame, content_columns: Sequence[str]
) -> DataFrame:
    """Materialize the events whose hash of ``content_columns`` matches that of another event.

    Most events are unique, so the hash filters them out without grouping by every column.
    """
    join_key = ["_content_hash"]
    hashed_events = events.withColumn("_content_hash", F.xxhash64(*content_columns))
    duplicate_hashes = materialize(
        hashed_events.groupBy(join_key).count().filter(F.col("count") > 1)
    )
    hot_keys = find_hot_keys_from_counts(duplicate_hashes, join_key)
    candidates = balanced_join(
        hashed_events,
        duplicate_hashes.select(join_key),
        join_key,
        "left_semi",
        hot=hot_keys,
    )
    return materialize(candidates.select(events.columns))
