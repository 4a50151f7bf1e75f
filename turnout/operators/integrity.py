"""Primary key and foreign key checks, since Parquet enforces neither constraint."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from turnout.concurrency import concurrently
from turnout.frames import explode_records, union_all
from turnout.functions.measures import bit_mask, sum_or_zero
from turnout.operators.resolution import BARCODE_KEY, LINE_KEY, SEAT
from turnout.sources.estate import ClubTables
from turnout.sources.schemas import PRIMARY_KEYS, REQUIRED_COLUMNS

TableColumn = tuple[str, str]

# Maps each referenced column to the foreign keys that reference it.
LINKS: dict[TableColumn, list[TableColumn]] = {
    ("product_catalogue", "product_id"): [
        ("ticket_line", "product_id"),
        ("ticket_transfer", "product_id"),
        ("access_scan", "product_id"),
        ("cashless_transaction", "product_id"),
    ],
    ("fan", "fan_id"): [
        ("ticket_line", "purchaser_fan_id"),
        ("ticket_transfer", "from_fan_id"),
        ("ticket_transfer", "to_fan_id"),
    ],
    ("ticket_transaction", "transaction_id"): [("ticket_line", "transaction_id")],
    ("ticket_line", "ticket_line_id"): [("ticket_transfer", "ticket_line_id")],
    ("ticket_line", "ticket_identifier"): [("access_scan", "ticket_identifier")],
}


class Violation(NamedTuple):
    """The violation count for one rule on one table, which may be zero."""

    table_name: str
    rule: str
    violations: int


def key_violations(estate: ClubTables) -> list[Violation]:
    """Check the primary key and required columns of every table, returning one entry per rule."""
    spark = estate.products.sparkSession
    results = concurrently(
        spark, lambda table: _check_table(estate, table), PRIMARY_KEYS
    )
    return [violation for violations in results for violation in violations]


def build_violation_report(estate: ClubTables) -> DataFrame:
    """Return ``key_violations`` as a DataFrame, plus the uniqueness checks resolution relies on."""
    lines, transfers = estate.lines, estate.transfers
    whole_transfers = transfers.filter(F.isnull("product_id"))
    duplicates_by_rule = {
        ("ticket_line", "identifier_unique"): _find_duplicate_keys(lines, BARCODE_KEY),
        ("ticket_transfer", "whole_transfer_unique"): _find_duplicate_keys(
            whole_transfers, LINE_KEY
        ),
        ("ticket_transfer", "seat_share_unique"): _find_duplicate_keys(transfers, SEAT),
    }
    uniqueness_violations = [
        duplicates.agg(F.lit(table), F.lit(rule), F.count("*")).toDF(*Violation._fields)
        for (table, rule), duplicates in duplicates_by_rule.items()
    ]
    schema_violations = explode_records(
        violation._asdict() for violation in key_violations(estate)
    )
    return union_all(
        [
            lines.sparkSession.range(1, numPartitions=1).select(schema_violations),
            *uniqueness_violations,
        ]
    )


def check_referential_integrity(estate: ClubTables) -> DataFrame:
    """Count total rows, null rows, orphan rows and distinct orphan values for each foreign key."""
    return union_all(
        _check_foreign_keys(estate, target, foreign_keys)
        for target, foreign_keys in LINKS.items()
    )


def _check_table(estate: ClubTables, table: str) -> list[Violation]:
    """Check one table in a single pass, shuffling one bitmap for every 64 consecutive keys.

    Duplicates exist only if a bitmap has fewer set bits than rows, so the per-key count runs only
    in that case.
    """
    df, key = estate.table(table), PRIMARY_KEYS[table]
    required = {"key": key} | {name: name for name in REQUIRED_COLUMNS.get(table, ())}
    null_counts = {
        f"{rule}_not_null": F.count_if(F.isnull(name))
        for rule, name in required.items()
    }
    key_bit = bit_mask(F.pmod(key, F.lit(64)))
    counts = null_counts | {
        "surplus_rows": F.count(key) - F.bit_count(F.bit_or(key_bit))
    }
    totals = (
        df.groupBy(F.shiftright(key, 6))
        .agg(*[count.alias(name) for name, count in counts.items()])
        .agg(*[sum_or_zero(name).alias(name) for name in counts])
        .first()
    )
    duplicate_key_count = (
        _find_duplicate_keys(df, [key]).count() if totals.surplus_rows else 0
    )
    null_violations = [Violation(table, rule, totals[rule]) for rule in null_counts]
    return [*null_violations, Violation(table, "key_unique", duplicate_key_count)]


def _find_duplicate_keys(df: DataFrame, key: Sequence[str]) -> DataFrame:
    return df.select(*key).dropna().groupBy(*key).count().filter(F.col("count") > 1)


def _check_foreign_keys(
    estate: ClubTables, target: TableColumn, foreign_keys: Sequence[TableColumn]
) -> DataFrame:
    """Check all foreign keys that reference ``target`` with a single aggregation instead of joins.

    Partial aggregation reduces a hot key to one row per task before the shuffle.
    """
    values = union_all(
        estate.table(table).select(
            F.col(column).alias("value"), F.lit(side).alias("side")
        )
        for side, (table, column) in enumerate([*foreign_keys, target])
    )
    value_counts = values.groupBy("value").agg(
        F.bool_or(F.col("side") == len(foreign_keys)).alias("is_known"),
        *[
            F.count_if(F.col("side") == side).alias(f"uses_{side}")
            for side in range(len(foreign_keys))
        ],
    )
    is_null = F.isnull("value")
    is_orphan = ~is_null & ~F.col("is_known")

    def build_metrics(side: int, table: str, column: str):
        row_count = F.col(f"uses_{side}")
        return {
            "table_name": table,
            "column_name": column,
            "total_rows": sum_or_zero(row_count),
            "null_rows": sum_or_zero(F.when(is_null, row_count)),
            "orphan_rows": sum_or_zero(F.when(is_orphan, row_count)),
            "orphan_values": F.count_if(is_orphan & (row_count > 0)),
        }

    return value_counts.agg(
        explode_records(
            build_metrics(side, *fk) for side, fk in enumerate(foreign_keys)
        )
    )
