"""Jobs that clean the ticketing tables and check their sales figures."""

from pyspark.sql import DataFrame, SparkSession

from turnout.models import categories
from turnout.operators import cleaning, revenue, sales
from turnout.plans.season import Season


def scrub_time_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trim the payment date strings and clear placeholder values, without parsing them."""
    payments_df = Season.read(spark, data_dir).payments.select(
        "transaction_id", "payment_date"
    )
    return cleaning.scrub_time_text(payments_df, "payment_date")


def clean_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse free-text payment dates into timestamps, keeping every payment and its raw text."""
    return cleaning.clean_transactions(Season.read(spark, data_dir).payments)


def parse_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count payment dates by parse outcome: parsed, zero date or unparseable."""
    return cleaning.compute_parse_coverage(clean_transactions(spark, data_dir))


def normalize_event_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean and parse the free-text timestamps of scans, till events and transfers."""
    season = Season.read(spark, data_dir)
    table_names = ("access_scan", "cashless_transaction", "ticket_transfer")
    return cleaning.extract_event_times(
        {name: season.table(name) for name in table_names}
    )


def canonicalize_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each ticket line's free-text label to its canonical category, regardless of product."""
    lines_df = Season.read(spark, data_dir).lines
    return cleaning.canonicalize_labels(
        lines_df.select("ticket_line_id", "category_label")
    )


def decode_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each ticket line's status code to a label, regardless of product."""
    lines_df = Season.read(spark, data_dir).lines
    return cleaning.decode_status(lines_df.select("ticket_line_id", "status"))


def clean_ticket_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ticket lines of known products, enriched with category, status label and product."""
    return Season.read(spark, data_dir).clean_lines


def category_mapping_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the label mapping against the manually verified categories."""
    return sales.compute_mapping_accuracy(Season.read(spark, data_dir).lines)


def unmapped_label_worklist(spark: SparkSession, data_dir: str) -> DataFrame:
    """List unmapped labels with their volume and likely category."""
    return sales.find_unmapped_labels(Season.read(spark, data_dir).lines)


def category_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a classifier on manually verified lines, so that unmapped labels also get a category."""
    return categories.predict_categories(Season.read(spark, data_dir).lines)


def status_filter_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise sales per product and category, showing what a live status filter silently drops."""
    return sales.summarize_sales_by_status(Season.read(spark, data_dir).clean_lines)


def ancillary_mix_by_fixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much parking and vouchers inflate a fixture's sales when filtering by name."""
    season = Season.read(spark, data_dir)
    return sales.compute_ancillary_mix(season.lines, season.products)


def payment_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each payment against the sum of its ticket lines."""
    season = Season.read(spark, data_dir)
    return sales.reconcile_payments(season.payments, season.lines)


def ticket_sales_pace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each fixture's cumulative sales before kick-off with those of earlier fixtures."""
    season = Season.read(spark, data_dir)
    return revenue.compute_sales_pace(season.products, season.lines, season.payments)
