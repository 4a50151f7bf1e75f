"""Barcode capture failures by gate and time. These can only be fixed at the gate, not downstream."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from turnout.frames import with_expensive_columns
from turnout.functions.measures import percentage
from turnout.functions.text import ascii_upper
from turnout.functions.times import floor_time, parse_time
from turnout.operators.resolution import BARCODE_KEY
from turnout.scaling.hot_keys import find_hot_keys
from turnout.scaling.joins import balanced_join
from turnout.scaling.windows import look_back
from turnout.sources.scratch import materialize

MIN_OUTAGE_SCANS = 5

MONITOR_WINDOW_SECONDS = 900
ALERT_MIN_LOSSES = 5
ALERT_MIN_SHARE = 0.25

# Aggregation levels of the product and gate cube, indexed by Spark's grouping id.
_GRAINS = ["fixture_gate", "fixture", "gate", "all"]


def compute_loss_by_gate(scans: DataFrame, lines: DataFrame) -> DataFrame:
    """Count missing and unknown barcodes per fixture and gate, per fixture, per gate and overall."""
    known_barcodes = (
        lines.select(*BARCODE_KEY).distinct().withColumn("is_known", F.lit(True))
    )
    is_missing = F.isnull("ticket_identifier")
    base_counts = (
        balanced_join(
            scans.select("scan_id", "product_id", "gate", *BARCODE_KEY),
            known_barcodes,
            BARCODE_KEY,
        )
        .groupBy("product_id", "gate")
        .agg(
            F.count("*").alias("scans"),
            F.count_if(is_missing).alias("no_identifier"),
            F.count_if(~is_missing & F.isnull("is_known")).alias("orphans"),
        )
    )
    count_cols = ["scans", "no_identifier", "orphans"]
    totals = base_counts.cube("product_id", "gate").agg(
        F.lit(_GRAINS)[F.grouping_id()].alias("grain"),
        *[F.sum(name).alias(name) for name in count_cols],
    )
    loss_pct = percentage(F.col("no_identifier") + F.col("orphans"), F.col("scans"))
    return totals.select(
        "grain", "product_id", "gate", *count_cols, loss_pct.alias("pct_unattributable")
    )


def find_orphan_barcodes(scans: DataFrame, lines: DataFrame) -> DataFrame:
    """Return ``ticket_identifier, scans`` for each scanned barcode with no matching ticket line."""
    scan_counts = (
        scans.dropna(subset=BARCODE_KEY)
        .groupBy(*BARCODE_KEY)
        .agg(F.count("*").alias("scans"))
    )
    return scan_counts.join(lines.select(*BARCODE_KEY).distinct(), BARCODE_KEY, "anti")


def find_misread_barcodes(scans: DataFrame, lines: DataFrame) -> DataFrame:
    """Return each orphan barcode with the number of sold barcodes it could be a misread of.

    A scanner may change the case, add spaces or truncate the barcode by any amount, so normalized
    orphans are matched to prefixes of sold barcodes. Prefixes are generated only for lengths that
    occur among the orphans. ``suggested_identifier`` is set only when exactly one candidate
    matches. It is a hint for manual review and is not used to credit scans.
    """
    normalized_barcode = ascii_upper(F.trim("ticket_identifier"))
    orphans = materialize(
        find_orphan_barcodes(scans, lines).withColumn("reading", normalized_barcode)
    )
    # This set stays small: n distinct lengths require about n^2 / 2 characters of input.
    orphan_lengths = orphans.agg(F.collect_set(F.length("reading"))).scalar()
    prefix_lengths = F.filter(
        "lengths", lambda length: length.between(1, F.length("whole"))
    )
    prefixes = (
        lines.select(*BARCODE_KEY)
        .distinct()
        .select(
            F.col("ticket_identifier").alias("sold_as"),
            normalized_barcode.alias("whole"),
        )
        .withColumn("lengths", orphan_lengths)
        .withColumn("cut", F.explode(prefix_lengths))
        .select("sold_as", F.left("whole", "cut").alias("reading"))
        .groupBy("reading")
        .agg(F.count("*").alias("candidates"), F.min("sold_as").alias("sold_as"))
    )
    return orphans.join(prefixes, "reading", "left").select(
        "ticket_identifier",
        "scans",
        F.coalesce("candidates", F.lit(0)).alias("candidates"),
        F.when(F.col("candidates") == 1, F.col("sold_as")).alias(
            "suggested_identifier"
        ),
    )


def find_outage_runs(scans: DataFrame, min_scans: int = MIN_OUTAGE_SCANS) -> DataFrame:
    """Find runs of consecutive scans without a barcode, per fixture and gate.

    Uses gaps-and-islands: all scans in a run share the same running count of captured barcodes.
    """
    gate_key = ["product_id", "gate"]
    parsed_scans = (
        with_expensive_columns(scans, scan_time=parse_time(F.col("scanned_at")))
        .filter(F.isnotnull("scan_time"))
        .withColumn("is_captured", F.isnotnull("ticket_identifier"))
        .select(*gate_key, "scan_id", "scan_time", "is_captured")
    )
    running_counts = look_back(
        parsed_scans,
        gate_key,
        ["scan_time", "scan_id"],
        totals={"captured_so_far": F.col("is_captured").cast("long")},
        hot=find_hot_keys(scans, gate_key),
    )
    return (
        running_counts.filter(~F.col("is_captured"))
        .groupBy(*gate_key, "captured_so_far")
        .agg(
            F.min_by("scan_id", F.struct("scan_time", "scan_id")).alias(
                "first_scan_id"
            ),
            F.min("scan_time").alias("started_at"),
            F.max("scan_time").alias("ended_at"),
            F.count("*").alias("scans"),
        )
        .filter(F.col("scans") >= min_scans)
        .select(
            "first_scan_id", "product_id", "gate", "started_at", "ended_at", "scans"
        )
    )


def compute_loss_per_window(
    scans: DataFrame, window_seconds: int = MONITOR_WINDOW_SECONDS
) -> DataFrame:
    """Count missing barcodes per gate and tumbling window, with an ``alert`` flag.

    Supports streaming input. Scans with an unparseable timestamp are grouped into a null window,
    so every scan is counted.
    """
    window_start = floor_time(F.col("scan_time"), window_seconds).alias("window_start")
    missing_count = F.col("no_identifier")
    scan_count = F.col("scans")
    return (
        scans.withColumn("scan_time", parse_time(F.col("scanned_at")))
        .groupBy("gate", window_start)
        .agg(
            F.count("*").alias("scans"),
            F.count_if(F.isnull("ticket_identifier")).alias("no_identifier"),
        )
        .withColumn("pct", percentage(missing_count, scan_count))
        .withColumn(
            "alert",
            (missing_count >= ALERT_MIN_LOSSES)
            & (missing_count >= scan_count * ALERT_MIN_SHARE),
        )
    )
