"""Repair defects that have an unambiguous fix, and record every change in an audit log."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from turnout.frames import union_all
from turnout.operators.capture import find_misread_barcodes
from turnout.operators.resolution import BARCODE_KEY
from turnout.operators.spend import repeated_till_events
from turnout.scaling.joins import balanced_join
from turnout.sources.estate import ClubTables
from turnout.sources.scratch import materialize

_COPY_CHUNK_SIZE = 10_000


def repair_tables(
    estate: ClubTables, misread_barcodes: DataFrame | None = None
) -> dict[str, DataFrame]:
    """Return the seven repaired tables and a ``repair_log`` entry per changed or removed row.

    The log has columns ``table_name, reason, original, detail``, where ``original`` is the row as
    JSON and ``detail`` is the barcode or till event that replaced it. No scans are dropped, and the
    repair is idempotent. Pass ``misread_barcodes`` to reuse a ``find_misread_barcodes`` result.
    """
    if misread_barcodes is None:
        misread_barcodes = find_misread_barcodes(estate.scans, estate.lines)
    repairs = {
        "access_scan": _correct_misread_scans(estate.scans, misread_barcodes),
        "cashless_transaction": _deduplicate_till_events(estate.cashless),
        "ticket_transfer": _deduplicate_transfers(estate.transfers),
    }
    logs = [
        log.select(F.lit(name).alias("table_name"), "*")
        for name, (_, log) in repairs.items()
    ]
    tables = {name: df for name, (df, _) in repairs.items()}
    return estate.tables() | tables | {"repair_log": union_all(logs)}


def _correct_misread_scans(
    scans: DataFrame, misread_barcodes: DataFrame
) -> tuple[DataFrame, DataFrame]:
    suggested = F.col("suggested_identifier")
    corrections = materialize(misread_barcodes.select(*BARCODE_KEY, suggested).dropna())
    joined = balanced_join(scans, corrections, BARCODE_KEY, row_id=["scan_id"])
    corrected = joined.withColumn(
        "ticket_identifier", F.coalesce(suggested, "ticket_identifier")
    )
    log = _log(
        joined.filter(suggested.isNotNull()), scans, "misread_barcode", suggested
    )
    return corrected.select(scans.columns), log


def _deduplicate_till_events(cashless: DataFrame) -> tuple[DataFrame, DataFrame]:
    first_id = F.col("first_cashless_id")
    duplicates = materialize(
        repeated_till_events(cashless).select("cashless_id", first_id)
    )
    log = _log(
        cashless.join(duplicates, "cashless_id"),
        cashless,
        "repeated_till_event",
        first_id,
    )
    return cashless.join(duplicates, "cashless_id", "anti"), log


def _deduplicate_transfers(transfers: DataFrame) -> tuple[DataFrame, DataFrame]:
    row_counts = materialize(transfers.groupBy(transfers.columns).count())
    # Explode the duplicates in chunks, so that no single array has to hold every copy of a row.
    num_copies = F.col("count")
    chunk_start = F.col("start")
    chunk_end = F.least(chunk_start + _COPY_CHUNK_SIZE - 1, num_copies)
    duplicates = (
        row_counts.filter(num_copies > 1)
        .withColumn(
            "start",
            F.explode(F.sequence(F.lit(2), num_copies, F.lit(_COPY_CHUNK_SIZE))),
        )
        .withColumn("copy", F.explode(F.sequence(chunk_start, chunk_end)))
    )
    return row_counts.drop("count"), _log(
        duplicates, transfers, "repeated_transfer", F.lit(None)
    )


def _log(
    affected_rows: DataFrame, source: DataFrame, reason: str, detail: Column
) -> DataFrame:
    original = F.to_json(F.struct(source.columns), {"ignoreNullFields": "false"})
    return affected_rows.select(F.lit(reason), original, detail.cast("string")).toDF(
        "reason", "original", "detail"
    )
