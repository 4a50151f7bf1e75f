"""Sales metrics that quantify the impact of data quality issues in the ticketing tables."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from turnout.functions.labels import (
    UNMAPPED,
    category_of,
    normalize_label,
    nearest_spelling,
)
from turnout.functions.measures import cents, percentage, sum_or_zero
from turnout.operators.catalogue import find_products_by_match_name

MAX_SUGGESTION_EDITS = 2


def compute_mapping_accuracy(lines: DataFrame) -> DataFrame:
    """Return a long-format confusion matrix of true vs. mapped category for hand-labelled lines."""
    label_counts = (
        lines.filter(F.isnotnull("category_canonical"))
        .groupBy("category_canonical", "category_label")
        .count()
    )
    pair_counts = label_counts.groupBy(
        "category_canonical", category_of(F.col("category_label")).alias("category")
    ).agg(
        F.sum("count").alias("line_count"),
        F.count("category_label").alias("raw_labels"),
    )
    true_category_total = F.sum("line_count").over(
        Window.partitionBy("category_canonical")
    )
    return pair_counts.withColumns(
        {
            "pct_of_true_category": percentage(
                F.col("line_count"), true_category_total
            ),
            "is_correct": F.col("category") == F.col("category_canonical"),
        }
    )


def find_unmapped_labels(
    lines: DataFrame, max_edits: int = MAX_SUGGESTION_EDITS
) -> DataFrame:
    """Return each unmapped label with its line count and the nearest known spelling."""
    raw_label = F.col("category_label")
    return (
        lines.filter(raw_label.isNotNull())
        .groupBy("category_label")
        .count()
        .filter(category_of(raw_label) == UNMAPPED)
        .groupBy(normalize_label(raw_label).alias("label"))
        .agg(F.sum("count").alias("line_count"))
        .withColumn("nearest", nearest_spelling(F.col("label"), max_edits))
        .select(
            "label",
            "line_count",
            F.col("nearest.spelling").alias("nearest_spelling"),
            "nearest.edits",
            F.col("nearest.category").alias("suggested_category"),
        )
    )


def sum_cents_for_status(status_label: str) -> Column:
    """Return an aggregate that sums the price, in cents, of cleaned lines with the given status."""
    return sum_or_zero(
        F.when(F.col("status_label") == status_label, cents(F.col("price")))
    )


def summarize_sales_by_status(clean_lines: DataFrame) -> DataFrame:
    """Aggregate line counts and revenue by status for each product and category.

    ``pct_hidden`` is the percentage of live and unclassified lines that a live-only filter drops.
    """
    sales = clean_lines.groupBy("product_id", "category", "product_type").agg(
        *[
            F.count_if(F.col("status_label") == label).alias(f"{label}_lines")
            for label in ("live", "cancelled", "unclassified", "other")
        ],
        sum_cents_for_status("live").alias("live_cents"),
        sum_cents_for_status("unclassified").alias("unclassified_cents"),
    )
    unclassified = F.col("unclassified_lines")
    return sales.withColumn(
        "pct_hidden", percentage(unclassified, unclassified + F.col("live_lines"))
    )


def compute_ancillary_mix(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Compare each match's own sales with the sales of all products containing its name."""
    sales = lines.groupBy("product_id").agg(
        F.count("*").alias("lines"), F.sum(cents(F.col("price"))).alias("cents")
    )
    is_match = F.col("product_id") == F.col("match_id")
    ancillary_lines = F.col("named_lines") - F.col("match_lines")
    return (
        find_products_by_match_name(products)
        .join(sales, "product_id", "left")
        .groupBy("match_id")
        .agg(
            sum_or_zero(F.when(is_match, F.col("lines"))).alias("match_lines"),
            sum_or_zero("lines").alias("named_lines"),
            sum_or_zero(F.when(is_match, F.col("cents"))).alias("match_cents"),
            sum_or_zero("cents").alias("named_cents"),
        )
        .withColumnRenamed("match_id", "product_id")
        .withColumn("pct_overstated", percentage(ancillary_lines, F.col("match_lines")))
    )


def reconcile_payments(payments: DataFrame, lines: DataFrame) -> DataFrame:
    """Reconcile each payment with the sum of its lines, keeping unmatched rows from both sides."""
    price_cents = cents(F.col("price")).alias("cents")
    payment_amounts = payments.select(
        "transaction_id", price_cents.alias("paid_cents"), F.lit(True).alias("is_paid")
    )
    line_totals = (
        lines.select("transaction_id", price_cents)
        .groupBy("transaction_id")
        .agg(
            F.count("*").alias("line_count"),
            F.count("cents").alias("priced_lines"),
            F.sum("cents").alias("line_cents"),
        )
    )
    is_price_missing = F.isnull("paid_cents") | (
        F.col("priced_lines") < F.col("line_count")
    )
    outcome = (
        F.when(F.isnull("is_paid"), "no_payment")
        .when(F.col("line_count") == 0, "no_lines")
        .when(is_price_missing, "price_missing")
        .when(F.col("paid_cents") == F.col("line_cents"), "balanced")
        .otherwise("mismatch")
    )
    return (
        payment_amounts.join(line_totals, "transaction_id", "full")
        .fillna(0, ["line_count", "line_cents"])
        .withColumn("outcome", outcome)
        .select("transaction_id", "paid_cents", "line_count", "line_cents", "outcome")
    )
