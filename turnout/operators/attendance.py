"""Measure the effect of attendee resolution per fixture, fan and seat.

``credits`` is the output of ``resolution.credit_visits`` filtered to matches. Every ``collect_set``
here collects only fixture IDs, so its size is bounded by the number of fixtures.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from turnout.frames import explode_records, union_all
from turnout.functions.labels import CANCELLED_STATUS
from turnout.functions.measures import sum_or_zero
from turnout.operators.catalogue import (
    MATCH,
    map_products_to_fixtures,
    filter_rows_by_product_type,
    filter_products_by_type,
)
from turnout.operators.resolution import (
    BARCODE_KEY,
    FAN_VISIT_KEY,
    LINE_KEY,
    PURCHASER,
    SEAT_SHARE,
    aggregate_barcode_visits,
    credit_visits,
    fan_attendance,
)
from turnout.scaling.joins import balanced_join
from turnout.sources.scratch import materialize


def reconcile_fixtures(
    scans: DataFrame, lines: DataFrame, transfers: DataFrame, products: DataFrame
) -> DataFrame:
    """Count each match's scans by attribution outcome, and its naive and resolved distinct fans."""
    scans = filter_rows_by_product_type(scans, products, MATCH)
    scan_counts = scans.groupBy("product_id").agg(
        F.count("*").alias("scans"),
        F.count_if(F.isnull("ticket_identifier")).alias("no_identifier"),
    )

    # Compute three groupings in one pass; only one of the three columns is set in each row.
    credits = credit_visits(
        aggregate_barcode_visits(scans, F.count("*").alias("scans")), lines, transfers
    )
    grouping_columns = ["ticket_identifier", "purchaser_fan_id", "attendee_fan_id"]
    grouped = credits.groupingSets(
        [["product_id", column] for column in grouping_columns],
        "product_id",
        *grouping_columns,
    ).agg(
        F.max("scans").alias("scans"),
        (F.count("attendee_fan_id") > 0).alias("has_attendee"),
    )
    matched_scans = F.when(F.isnotnull("ticket_identifier"), F.col("scans"))
    matched_counts = grouped.groupBy("product_id").agg(
        sum_or_zero(F.when(F.col("has_attendee"), matched_scans)).alias("attributed"),
        sum_or_zero(F.when(~F.col("has_attendee"), matched_scans)).alias("ownerless"),
        F.count("purchaser_fan_id").alias("naive_fans"),
        F.count("attendee_fan_id").alias("resolved_fans"),
    )

    orphan_count = (
        F.col("scans")
        - F.col("no_identifier")
        - F.col("attributed")
        - F.col("ownerless")
    )
    return (
        filter_products_by_type(products, MATCH)
        .join(scan_counts, "product_id", "left")
        .join(matched_counts, "product_id", "left")
        .fillna(0)
        .select(
            "product_id",
            "scans",
            "attributed",
            "no_identifier",
            orphan_count.alias("orphans"),
            "ownerless",
            "naive_fans",
            "resolved_fans",
        )
    )


def estimate_no_shows(
    scans: DataFrame, lines: DataFrame, products: DataFrame
) -> DataFrame:
    """Return each match's uncancelled ticket count with lower and upper bounds on no-shows.

    The width of the range reflects incomplete scan data. A scan with a missing or unknown barcode
    may or may not belong to an unscanned ticket. When tickets share a barcode, the first scan
    confirms one attendee, and each further scan may or may not be another.
    """
    product_fixtures = map_products_to_fixtures(products).drop("kickoff")
    valid_tickets = (
        lines.filter(~F.col("status").eqNullSafe(CANCELLED_STATUS))
        .groupBy(*BARCODE_KEY, F.col("product_id").alias("ticket_product_id"))
        .agg(F.count("*").alias("tickets"))
    )
    visits = aggregate_barcode_visits(scans, F.count("*").alias("scans"))
    sold_tickets = valid_tickets.join(product_fixtures, "ticket_product_id").select(
        "product_id", "tickets"
    )
    used_tickets = (
        valid_tickets.join(visits, BARCODE_KEY)
        .join(product_fixtures, ["ticket_product_id", "product_id"])
        .groupBy(*BARCODE_KEY, "product_id")
        .agg(F.least(F.sum("tickets"), F.max("scans")).alias("scanned_tickets"))
        .select("product_id", "scanned_tickets", F.lit(1).alias("surely_used"))
    )
    orphan_scans = visits.join(
        lines.select(*BARCODE_KEY).distinct(), BARCODE_KEY, "anti"
    ).select("product_id", F.col("scans").alias("orphan_scans"))
    missing_barcode_scans = scans.filter(F.isnull("ticket_identifier")).select(
        "product_id", F.lit(1).alias("no_identifier")
    )
    count_columns = ["tickets", "scanned_tickets", "no_identifier", "orphan_scans"]
    totals = (
        union_all([sold_tickets, used_tickets, orphan_scans, missing_barcode_scans])
        .groupBy("product_id")
        .agg(*[F.sum(name).alias(name) for name in [*count_columns, "surely_used"]])
    )
    used_upper_bound = (
        F.col("scanned_tickets") + F.col("no_identifier") + F.col("orphan_scans")
    )
    return (
        filter_products_by_type(products, MATCH)
        .join(totals, "product_id", "left")
        .fillna(0)
        .select(
            "product_id",
            *count_columns,
            F.greatest(F.col("tickets") - used_upper_bound, F.lit(0)).alias(
                "no_shows_at_least"
            ),
            (F.col("tickets") - F.col("surely_used")).alias("no_shows_at_most"),
        )
    )


def find_misattributed_fans(credits: DataFrame) -> DataFrame:
    """Return fans whose fixtures as a purchaser differ from their fixtures as an attendee."""
    roles = credits.select(
        "product_id",
        explode_records(
            [
                {"fan_id": F.col("purchaser_fan_id"), "is_attendee": False},
                {"fan_id": F.col("attendee_fan_id"), "is_attendee": True},
            ]
        ),
    )
    purchased = F.col("bought")
    attended = F.col("came")
    return (
        roles.filter(F.isnotnull("fan_id"))
        .groupBy(*FAN_VISIT_KEY)
        .agg(
            F.bool_or(~F.col("is_attendee")).alias("bought"),
            F.bool_or("is_attendee").alias("came"),
        )
        .groupBy("fan_id")
        .agg(
            F.count_if(purchased).alias("naive_fixtures"),
            F.count_if(attended).alias("resolved_fixtures"),
            F.count_if(purchased & ~attended).alias("wrongly_credited"),
            F.count_if(attended & ~purchased).alias("uncredited"),
        )
        .filter(F.col("wrongly_credited") + F.col("uncredited") > 0)
    )


def summarize_seat_usage(
    season_lines: DataFrame, credits: DataFrame, fixture_count: int
) -> DataFrame:
    """Count the fixtures each season seat was used by its buyer, lent, transferred or unused."""
    is_lent = F.col("resolution") == SEAT_SHARE
    usage = credits.groupBy("ticket_line_id").agg(
        _count_fixtures_where(F.lit(True)).alias("used"),
        _count_fixtures_where(F.col("resolution") != PURCHASER).alias("passed_on"),
        _count_fixtures_where(is_lent).alias("lent"),
        F.count_distinct(F.when(is_lent, F.col("attendee_fan_id"))).alias("guests"),
    )
    return (
        season_lines.join(usage, "ticket_line_id", "left")
        .fillna(0, ["used", "passed_on", "lent", "guests"])
        .select(
            "ticket_line_id",
            "purchaser_fan_id",
            (F.col("used") - F.col("passed_on")).alias("own_fixtures"),
            F.col("lent").alias("lent_fixtures"),
            (F.col("passed_on") - F.col("lent")).alias("transferred_fixtures"),
            (fixture_count - F.col("used")).alias("unused_fixtures"),
            "guests",
        )
    )


def find_guest_prospects(credits: DataFrame, holders: DataFrame) -> DataFrame:
    """Return fans without a season ticket who attended on tickets purchased by someone else."""
    fixtures_by_host = (
        credits.dropna(subset=["attendee_fan_id", "purchaser_fan_id"])
        .groupBy(
            F.col("attendee_fan_id").alias("fan_id"),
            F.col("purchaser_fan_id").alias("host"),
        )
        .agg(F.collect_set("product_id").alias("fixtures"))
    )
    is_borrowed = F.col("host") != F.col("fan_id")
    host_sort_key = F.when(
        is_borrowed, F.struct((-F.size("fixtures")).alias("rank"), "host")
    )
    return (
        fixtures_by_host.select(
            "fan_id",
            "host",
            host_sort_key.alias("standing"),
            F.posexplode("fixtures").alias("position", "product_id"),
        )
        .groupBy("fan_id")
        .agg(
            _count_fixtures_where(is_borrowed).alias("borrowed_fixtures"),
            _count_fixtures_where(~is_borrowed).alias("own_fixtures"),
            F.count_if(is_borrowed & (F.col("position") == 0)).alias("hosts"),
            F.min("standing")["host"].alias("main_host_fan_id"),
        )
        .filter(F.col("hosts") > 0)
        .join(holders, "fan_id", "anti")
    )


def mark_attended(
    visits: DataFrame, scans: DataFrame, lines: DataFrame, transfers: DataFrame
) -> DataFrame:
    """Add ``attended`` to a small set of fan-product pairs, resolving only those fans' tickets."""
    visits = materialize(visits)
    fans = visits.select("fan_id").distinct()
    incoming_transfers = transfers.join(fans.toDF("to_fan_id"), "to_fan_id", "semi")
    columns = ["ticket_line_id", "ticket_identifier", "purchaser_fan_id"]
    fan_lines = materialize(
        lines.join(fans.toDF("purchaser_fan_id"), "purchaser_fan_id", "semi")
        .unionByName(
            lines.join(
                incoming_transfers.select(*LINE_KEY).distinct(), LINE_KEY, "semi"
            )
        )
        .select(*columns)
        .distinct()
    )
    scans = scans.select("scan_id", "product_id", *BARCODE_KEY)
    fan_barcodes = fan_lines.select(*BARCODE_KEY).distinct()
    fan_scans = balanced_join(scans, fan_barcodes, BARCODE_KEY, "left_semi")
    credits = credit_visits(aggregate_barcode_visits(fan_scans), fan_lines, transfers)
    attendance = fan_attendance(credits).withColumn("attended", F.lit(True))
    flagged_visits = visits.join(attendance, FAN_VISIT_KEY, "left").fillna(
        False, ["attended"]
    )
    return flagged_visits.select(*visits.columns, "attended")


def _count_fixtures_where(condition: Column) -> Column:
    return F.size(F.collect_set(F.when(condition, F.col("product_id")))).cast("long")
