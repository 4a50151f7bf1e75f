"""Parse timestamps, canonicalize categories and decode statuses, all without a shuffle."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from turnout.frames import union_all
from turnout.functions.labels import (
    CATEGORY_SPELLINGS,
    Spellings,
    category_of,
    status_label,
)
from turnout.functions.times import is_zero_date, parse_time, clean_time_string
from turnout.sources.schemas import SCHEMAS, TIME_COLUMNS


def scrub_time_text(
    df: DataFrame, input_col: str, output_col: str = "scrubbed_time"
) -> DataFrame:
    """Add the trimmed timestamp string, or null if it is blank or a zero date."""
    return df.withColumn(output_col, clean_time_string(F.col(input_col)))


def normalize_timestamps(
    df: DataFrame, input_col: str, output_col: str = "event_at"
) -> DataFrame:
    """Add the parsed wall-clock timestamp, or null if the string is unparseable."""
    return df.withColumn(output_col, parse_time(F.col(input_col)))


def canonicalize_labels(
    df: DataFrame,
    input_col: str = "category_label",
    spellings: Spellings = CATEGORY_SPELLINGS,
) -> DataFrame:
    """Add the canonical ``category`` for a free-text label, or ``Unmapped`` if none matches."""
    return df.withColumn("category", category_of(F.col(input_col), spellings))


def decode_status(df: DataFrame, input_col: str = "status") -> DataFrame:
    """Add ``status_label``: live, cancelled, unclassified or other."""
    return df.withColumn("status_label", status_label(F.col(input_col)))


def clean_transactions(payments: DataFrame) -> DataFrame:
    """Return every payment with a parsed ``payment_at`` and the original string as ``raw_date``."""
    return normalize_timestamps(payments, "payment_date", "payment_at").select(
        "transaction_id",
        "status",
        "price",
        F.col("payment_date").alias("raw_date"),
        "payment_at",
    )


def compute_parse_coverage(clean_payments: DataFrame) -> DataFrame:
    """Return one row that breaks down all payment dates into parsed, zero and unparsed counts."""
    counts = clean_payments.agg(
        F.count("*").alias("total"),
        F.count("payment_at").alias("parsed"),
        F.count_if(is_zero_date(F.col("raw_date"))).alias("zero_dates"),
    )
    return counts.withColumn(
        "unparsed", F.col("total") - F.col("parsed") - F.col("zero_dates")
    )


def clean_ticket_lines(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Return the lines of known products with category, status label and catalogue product type.

    The line's denormalized ``product_type`` is ignored because it can be null or wrong.
    """
    labelled_lines = decode_status(canonicalize_labels(lines.drop("product_type")))
    return labelled_lines.join(products, "product_id").select(
        "ticket_line_id",
        "transaction_id",
        "product_id",
        "product_type",
        "product_name",
        "purchaser_fan_id",
        "ticket_identifier",
        "price",
        "category",
        "status_label",
    )


def extract_event_times(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Union the raw, cleaned and parsed timestamp of every row in the given tables."""
    raw_times = union_all(
        df.select(
            F.lit(name).alias("table_name"),
            F.col(SCHEMAS[name].names[0]).alias("record_id"),
            F.col(TIME_COLUMNS[name]).alias("raw_time"),
        )
        for name, df in tables.items()
    )
    return normalize_timestamps(scrub_time_text(raw_times, "raw_time"), "raw_time")
