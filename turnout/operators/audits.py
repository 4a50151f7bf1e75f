"""Data quality checks that measure known defects in the raw tables before cleaning."""

from collections.abc import Callable, Mapping
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from turnout.frames import unpivot_metrics, union_all
from turnout.functions.draws import DEFAULT_SEED, random_uniform
from turnout.functions.measures import percentage
from turnout.functions.times import fails_date_cast, detect_time_format
from turnout.operators.catalogue import MATCH, filter_products_by_type
from turnout.operators.cleaning import extract_event_times
from turnout.sources.estate import ClubTables
from turnout.sources.schemas import PRIMARY_KEYS

# Names of the seven checks as they appear in the report.
SCAN_CHECK = "A. scans with no ticket identifier"
STATUS_CHECK = "B. ticket lines with NULL status"
LABEL_CHECK = "C. distinct category labels vs real categories"
DATE_CHECK = "D. payment dates failing a naive cast"
CASHLESS_CHECK = "E. cashless rows with no order reference"
CATALOGUE_CHECK = "F. catalogue composition"
TRANSFER_CHECK = "G. transfers and seat shares"


class RowDefect(NamedTuple):
    """A row-level defect check, with the output column names for its row and defect counts."""

    title: str
    table: str
    column: str
    rows_name: str
    defects_name: str
    test: Callable[[Column], Column] = F.isnull

    def is_present(self) -> Column:
        return self.test(F.col(self.column))


MISSING_IDENTIFIER = RowDefect(
    SCAN_CHECK, "access_scan", "ticket_identifier", "total_scans", "unattributable"
)
UNCLASSIFIED_STATUS = RowDefect(
    STATUS_CHECK, "ticket_line", "status", "total_lines", "unclassified"
)
UNCASTABLE_DATE = RowDefect(
    DATE_CHECK,
    "ticket_transaction",
    "payment_date",
    "total_transactions",
    "uncastable",
    test=fails_date_cast,
)
MISSING_ORDER_REFERENCE = RowDefect(
    CASHLESS_CHECK,
    "cashless_transaction",
    "order_reference",
    "total_rows",
    "unattributable",
)
ROW_DEFECTS = (
    MISSING_IDENTIFIER,
    UNCLASSIFIED_STATUS,
    UNCASTABLE_DATE,
    MISSING_ORDER_REFERENCE,
)


def count_table_rows(estate: ClubTables, *table_names: str) -> DataFrame:
    """Return one row of counts for the named tables, defaulting to all tables and the fixtures."""
    tables = {
        "ticket_lines": estate.lines,
        "scans": estate.scans,
        "cashless": estate.cashless,
        "fixtures": filter_products_by_type(estate.products, MATCH),
        "payments": estate.payments,
        "transfers": estate.transfers,
        "fans": estate.fans,
        "products": estate.products,
    }
    table_names = table_names or tuple(tables)
    tagged_rows = union_all(
        tables[name].select(F.lit(name).alias("source")) for name in table_names
    )
    return tagged_rows.agg(
        *[F.count_if(F.col("source") == name).alias(name) for name in table_names]
    )


def compute_defect_rate(
    df: DataFrame,
    is_defective: Column,
    total_col: str = "rows",
    defects_col: str = "defects",
) -> DataFrame:
    """Return one row with the row count, defect count and defect percentage (``pct``)."""
    counts = df.agg(
        F.count("*").alias(total_col), F.count_if(is_defective).alias(defects_col)
    )
    return counts.withColumn("pct", percentage(F.col(defects_col), F.col(total_col)))


def measure_defect(estate: ClubTables, defect: RowDefect) -> DataFrame:
    """Compute the rate of one known defect, labelled with its check name."""
    df = estate.table(defect.table)
    rate = compute_defect_rate(
        df, defect.is_present(), defect.rows_name, defect.defects_name
    )
    return _with_check_name(defect.title, rate)


def count_distinct_labels(lines: DataFrame) -> DataFrame:
    """Count the distinct free-text category labels and the distinct canonical categories."""
    pairs = lines.select("category_label", "category_canonical").distinct()
    counts = pairs.agg(
        F.count_distinct("category_label").alias("labels_in_data"),
        F.count_distinct("category_canonical").alias("actual_categories"),
    )
    return _with_check_name(LABEL_CHECK, counts)


def count_products_by_type(products: DataFrame) -> DataFrame:
    """Count products by type to show how much of the catalogue is ancillary."""
    counts = products.groupBy("product_type").agg(F.count("*").alias("products"))
    return _with_check_name(CATALOGUE_CHECK, counts)


def count_transfers_by_scope(transfers: DataFrame) -> DataFrame:
    """Count whole-ticket transfers and single-fixture seat shares."""
    counts = transfers.agg(
        F.count_if(F.isnull("product_id")).alias("whole_ticket_transfers"),
        F.count("product_id").alias("single_fixture_seat_shares"),
        F.count("*").alias("total"),
    )
    return _with_check_name(TRANSFER_CHECK, counts)


def defect_report(estate: ClubTables) -> DataFrame:
    """Return all seven checks in long format: ``check_name, dimension, metric, value``."""
    single_row_checks = [
        *[measure_defect(estate, defect) for defect in ROW_DEFECTS],
        count_distinct_labels(estate.lines),
        count_transfers_by_scope(estate.transfers),
    ]
    type_counts = count_products_by_type(estate.products).withColumnRenamed(
        "product_type", "dimension"
    )
    return union_all(
        [unpivot_metrics(type_counts, "check_name", "dimension")]
        + [unpivot_metrics(check, "check_name") for check in single_row_checks]
    )


def compare_reports(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return each metric in the ``after`` defect report alongside its value in ``before``."""
    metrics = union_all(
        [
            before.withColumnRenamed("value", "value_before"),
            after.withColumnRenamed("value", "value_after").withColumn(
                "in_after", F.lit(True)
            ),
        ]
    )
    return (
        metrics.groupBy("check_name", "dimension", "metric")
        .agg(
            *[
                F.max(name).alias(name)
                for name in ("value_before", "value_after", "in_after")
            ]
        )
        .filter("in_after")
        .drop("in_after")
    )


def estimate_defect_rates(
    estate: ClubTables, fraction: float = 0.1, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Estimate the four row-level defect rates from a random sample of each table."""

    def estimate_rate(defect: RowDefect) -> DataFrame:
        random_value = random_uniform(
            seed, f"audit {defect.table}", PRIMARY_KEYS[defect.table]
        )
        sample = estate.table(defect.table).filter(random_value < fraction)
        metrics = compute_defect_rate(
            sample, defect.is_present(), "sampled_rows", "sampled_defects"
        )
        return metrics.select(F.lit(defect.table).alias("table_name"), "*")

    return union_all(map(estimate_rate, ROW_DEFECTS)).withColumnRenamed(
        "pct", "pct_estimate"
    )


def profile_time_encodings(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return the row count, naive cast failures and time range per table and timestamp format."""
    raw_time = F.col("raw_time")
    return (
        extract_event_times(tables)
        .groupBy(
            "table_name",
            detect_time_format(raw_time, F.col("event_at")).alias("encoding"),
        )
        .agg(
            F.count("*").alias("row_count"),
            F.count_if(fails_date_cast(raw_time)).alias("uncastable"),
            F.min("event_at").alias("earliest_at"),
            F.max("event_at").alias("latest_at"),
        )
    )


def _with_check_name(check_name: str, metrics: DataFrame) -> DataFrame:
    return metrics.select(F.lit(check_name).alias("check_name"), "*")
