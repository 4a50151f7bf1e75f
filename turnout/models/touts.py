"""Score accounts to distinguish ticket resale from lending.

Lenders tend to transfer to the same few people, receive tickets in return, and attend themselves.
Resellers transfer most of what they buy, each time to a new recipient, and do not attend.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from turnout.frames import explode_records
from turnout.operators.catalogue import (
    MATCH,
    SEASON_TICKET,
    filter_rows_by_product_type,
)
from turnout.operators.resolution import FAN_VISIT_KEY, LINE_KEY
from turnout.scaling.joins import balanced_join

# Weight of each resale signal. The weights sum to 1.
SIGNAL_WEIGHTS = {"stranger_share": 0.5, "passed_on_share": 0.35, "absent_share": 0.15}
# Stranger count at which the score is halved, since a few one-off transfers are weak evidence.
HALF_CONFIDENCE_STRANGERS = 5
TOUT_THRESHOLD = 0.6


def score_resale(
    lines: DataFrame,
    transfers: DataFrame,
    attendance: DataFrame,
    products: DataFrame,
    threshold: float = TOUT_THRESHOLD,
) -> DataFrame:
    """Compute ``resale_score`` and ``is_likely_tout`` for each sender of a match or season ticket.

    A stranger is a recipient who received exactly one ticket from the account and never sent one
    back. The three signals are the shares of transfers sent to strangers, of purchased tickets
    that were transferred, and of fixtures with a transfer that the account did not attend.
    """
    admission_products = products.filter(
        F.col("product_type").isin(MATCH, SEASON_TICKET)
    )
    tickets = lines.join(admission_products, "product_id", "semi").select(
        *LINE_KEY, "purchaser_fan_id", F.col("product_id").alias("ticket_product_id")
    )
    outgoing_transfers = (
        transfers.filter(F.col("from_fan_id") != F.col("to_fan_id"))
        .select(
            *LINE_KEY, "product_id", F.col("from_fan_id").alias("fan_id"), "to_fan_id"
        )
        .distinct()
    )
    ticket_transfers = balanced_join(outgoing_transfers, tickets, LINE_KEY, "inner")

    features = (
        _aggregate_transfer_partners(ticket_transfers)
        .join(_compute_purchase_features(tickets, ticket_transfers), "fan_id", "left")
        .join(
            _compute_attendance_features(ticket_transfers, attendance, products),
            "fan_id",
            "left",
        )
        .fillna(0)
    )
    signals = features.withColumns(
        {
            "stranger_share": _safe_divide("strangers", "hand_overs"),
            "passed_on_share": _safe_divide("tickets_passed_on", "tickets_bought"),
            "absent_share": _safe_divide("fixtures_absent", "fixtures_traded"),
        }
    )
    confidence = F.col("strangers") / (F.col("strangers") + HALF_CONFIDENCE_STRANGERS)
    score = confidence * sum(
        F.col(signal) * weight for signal, weight in SIGNAL_WEIGHTS.items()
    )
    return signals.withColumns(
        {"resale_score": score, "is_likely_tout": score >= threshold}
    )


def _aggregate_transfer_partners(ticket_transfers: DataFrame) -> DataFrame:
    sender = F.col("fan_id")
    recipient = F.col("to_fan_id")
    directions = [
        {"fan_id": sender, "partner": recipient, "gave": True},
        {"fan_id": recipient, "partner": sender, "gave": False},
    ]
    return (
        ticket_transfers.select(explode_records(directions))
        .groupBy("fan_id", "partner")
        .agg(F.count_if("gave").alias("given"), F.count("*").alias("dealings"))
        .filter(F.col("given") > 0)
        .groupBy("fan_id")
        .agg(
            F.sum("given").alias("hand_overs"),
            F.count("*").alias("recipients"),
            F.count_if(F.col("dealings") == 1).alias("strangers"),
        )
    )


def _compute_purchase_features(
    tickets: DataFrame, ticket_transfers: DataFrame
) -> DataFrame:
    purchase_counts = tickets.groupBy(F.col("purchaser_fan_id").alias("fan_id")).agg(
        F.count("*").alias("tickets_bought")
    )
    transferred_counts = (
        ticket_transfers.filter(F.col("fan_id") == F.col("purchaser_fan_id"))
        .groupBy("fan_id")
        .agg(F.count_distinct("ticket_line_id").alias("tickets_passed_on"))
    )
    return purchase_counts.join(transferred_counts, "fan_id", "left")


def _compute_attendance_features(
    ticket_transfers: DataFrame, attendance: DataFrame, products: DataFrame
) -> DataFrame:
    fixture_id = F.coalesce("product_id", "ticket_product_id").alias("product_id")
    traded_fixtures = filter_rows_by_product_type(
        ticket_transfers.select("fan_id", fixture_id), products, MATCH
    ).distinct()
    return (
        traded_fixtures.join(
            attendance.withColumn("came", F.lit(True)), FAN_VISIT_KEY, "left"
        )
        .groupBy("fan_id")
        .agg(
            F.count("*").alias("fixtures_traded"),
            F.count_if(F.isnull("came")).alias("fixtures_absent"),
        )
    )


def _safe_divide(numerator: str, denominator: str) -> Column:
    return F.coalesce(F.try_divide(numerator, denominator), F.lit(0.0))
