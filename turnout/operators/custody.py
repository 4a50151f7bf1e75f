"""Ticket ownership over time. Unparseable transfer timestamps sort before all others."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from turnout.frames import union_all
from turnout.operators.catalogue import map_products_to_fixtures
from turnout.operators.resolution import (
    BARCODE_VISIT_KEY,
    LINE_KEY,
    SEAT,
    aggregate_barcode_visits,
    parse_transfers,
)
from turnout.scaling.hot_keys import find_hot_keys
from turnout.scaling.joins import balanced_join
from turnout.scaling.windows import look_back
from turnout.sources.scratch import materialize


def get_holders_at_kickoff(
    lines: DataFrame, transfers: DataFrame, scans: DataFrame, products: DataFrame
) -> DataFrame:
    """Return one row per ticket and valid fixture, with the holder as of kickoff and a scanned flag."""
    product_fixtures = map_products_to_fixtures(products)
    tickets = lines.select(
        "ticket_line_id",
        "purchaser_fan_id",
        "ticket_identifier",
        F.col("product_id").alias("ticket_product_id"),
    )

    parsed_transfers = parse_transfers(transfers).select(
        "ticket_line_id",
        F.col("product_id").alias("lent_for"),
        "transferred_at",
        "to_fan_id",
    )
    is_share = F.isnotnull("lent_for")
    applies_to_fixture = ~is_share | (F.col("lent_for") == F.col("product_id"))
    is_before_kickoff = F.coalesce(
        F.col("transferred_at") <= F.col("kickoff"), F.lit(True)
    )
    precedence = F.struct(is_share.alias("is_share"), "transferred_at", "to_fan_id")
    effective_transfers = (
        balanced_join(
            parsed_transfers,
            tickets.select(*LINE_KEY, "ticket_product_id"),
            LINE_KEY,
            "inner",
        )
        .join(product_fixtures, "ticket_product_id")
        .filter(applies_to_fixture & is_before_kickoff)
        .groupBy(*SEAT)
        .agg(F.max(precedence).alias("transfer"))
    )

    seats = tickets.join(product_fixtures.drop("kickoff"), "ticket_product_id").drop(
        "ticket_product_id"
    )
    barcode_visits = aggregate_barcode_visits(scans).withColumn(
        "is_scanned", F.lit(True)
    )
    held_by = (
        F.when(F.isnull("transfer"), "purchaser")
        .when(F.col("transfer.is_share"), "seat_share")
        .otherwise("transfer")
    )
    return (
        balanced_join(seats, barcode_visits, BARCODE_VISIT_KEY)
        .join(effective_transfers, SEAT, "left")
        .select(
            *SEAT,
            F.coalesce("transfer.to_fan_id", "purchaser_fan_id").alias("holder_fan_id"),
            held_by.alias("held_by"),
            F.isnotnull("is_scanned").alias("was_scanned"),
        )
    )


def build_custody_history(lines: DataFrame, transfers: DataFrame) -> DataFrame:
    """Build an SCD Type 2 ownership history for every transferred ticket.

    A ticket's events are its purchase, its transfers and a closing sentinel with no timestamp.
    Each event ends the validity period of the previous one, so a single lag yields all periods.
    """
    purchase_phase, transfer_phase, closing_phase = range(3)
    whole_transfers = parse_transfers(
        transfers.filter(F.isnull("product_id") & F.isnotnull("ticket_line_id"))
    )
    hot_keys = find_hot_keys(whole_transfers, LINE_KEY)
    recipient = F.col("to_fan_id").alias("fan_id")
    deduped_transfers = whole_transfers.select(
        *LINE_KEY, "transferred_at", recipient
    ).distinct()
    transferred_lines = materialize(
        lines.select(*LINE_KEY, F.col("purchaser_fan_id").alias("fan_id")).join(
            whole_transfers.select(*LINE_KEY).distinct(), LINE_KEY, "semi"
        )
    )
    transfer_events = balanced_join(
        deduped_transfers,
        transferred_lines.select(*LINE_KEY),
        LINE_KEY,
        "left_semi",
        hot=hot_keys,
    )
    events = union_all(
        [
            transfer_events.withColumn("phase", F.lit(transfer_phase)),
            transferred_lines.withColumn(
                "phase", F.explode(F.lit([purchase_phase, closing_phase]))
            ),
        ]
    )
    sequenced_events = look_back(
        events,
        LINE_KEY,
        ["phase", "transferred_at", "fan_id"],
        totals={"events_so_far": F.lit(1)},
        previous={"ended": F.struct("fan_id", "transferred_at")},
        hot=hot_keys,
    )
    return sequenced_events.filter(F.col("phase") != purchase_phase).select(
        "ticket_line_id",
        (F.col("events_so_far") - 2).cast("int").alias("step"),
        "ended.fan_id",
        F.col("ended.transferred_at").alias("valid_from"),
        F.col("transferred_at").alias("valid_to"),
        (F.col("phase") == closing_phase).alias("is_current"),
    )
