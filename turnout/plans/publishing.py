"""Jobs that load the raw tables, publish the resolved layer and build the season report."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from turnout.concurrency import concurrently
from turnout.frames import unpivot_metrics, sort_small_report, union_all
from turnout.functions.measures import sum_or_zero
from turnout.operators import (
    audits,
    capture,
    catalogue,
    cleaning,
    integrity,
    repairs,
    resolution,
    segments,
    spend,
)
from turnout.plans.fixture_store import RAW_FACT_TABLES, FixtureStore
from turnout.plans.resolved_layer import ResolvedLayer, publish_layer
from turnout.plans.season import Season
from turnout.sources.estate import ClubTables, missing_columns
from turnout.sources.layout import add_partition_column
from turnout.sources.schemas import CLUB_TABLE_SCHEMAS
from turnout.sources.scratch import materialize, create_scratch_dir
from turnout.sources.versions import publish_and_read, publish_tables


class InvalidEstateError(ValueError):
    """Raised when the input is missing a column or violates a key or required-field constraint."""


def load_estate(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Validate the seven raw tables, replace the previous load and return the stored row counts.

    Rows are stored unmodified, with scans and till events partitioned by product. Nothing is
    published if validation fails.
    """
    return audits.count_table_rows(
        _validate_and_publish(
            spark, data_dir, output or create_scratch_dir(spark, "estate")
        )
    )


def load_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows and fixtures in the input without storing it."""
    return audits.count_table_rows(ClubTables.read(spark, data_dir))


def build_resolved_layer(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish the cleaned and resolved layer as four SQL views and return its control totals.

    The views are ``v_transaction_clean``, ``v_ticket_line_clean``, ``v_scan_resolved`` and
    ``v_fan_fixture_attendance``. If ``output`` is set, the views read from tables materialised
    there, so that scans are resolved once instead of in every query.
    """
    return _compute_control_totals(
        publish_layer(spark, ClubTables.read(spark, data_dir), output)
    )


def store_facts_by_fixture(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Store scans, till events and resolved scans partitioned by product, and return row counts.

    ``FixtureStore`` can then read only a campaign's lapse window or reload a single fixture.
    """
    club_tables = ClubTables.read(spark, data_dir)
    store = FixtureStore(spark, output or create_scratch_dir(spark, "facts"))
    store.load(club_tables)
    return store.inventory(club_tables.products)


def repair_estate(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Store a repaired copy of the raw tables and return key metrics before and after the repair.

    Misread barcodes are corrected, and till events and transfers are deduplicated. A ``repair_log``
    table stored with the copy records each affected row's original values and the reason.
    """
    original_season = Season.read(spark, data_dir)
    misread_df = materialize(
        capture.find_misread_barcodes(original_season.scans, original_season.lines)
    )
    repaired_tables = repairs.repair_tables(original_season, misread_df)
    published_dir = publish_tables(
        spark, output or create_scratch_dir(spark, "repaired"), repaired_tables
    )
    repaired_season = Season.read(spark, published_dir)
    remaining_orphans_df = capture.find_orphan_barcodes(
        repaired_season.scans, repaired_season.lines
    )
    before_df = _compute_key_metrics(original_season, misread_df).toDF(
        "metric", "value_before"
    )
    after_df = _compute_key_metrics(repaired_season, remaining_orphans_df).toDF(
        "metric", "value_after"
    )
    return sort_small_report(before_df.join(after_df, "metric"), "metric")


def season_report(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Run the load, audit, resolve and segment stages, then store and return a combined report.

    Writes ``estate``, ``resolved`` and ``report`` under ``output``. Each stage reads what this run
    has already published, so stale data from an earlier run cannot reach the report.
    """
    output = output or create_scratch_dir(spark, "season")
    club_tables = _validate_and_publish(spark, data_dir, f"{output}/estate")
    audit_df = materialize(
        audits.defect_report(club_tables).withColumnRenamed("check_name", "section")
    )
    stage_metrics = {
        "load": _to_section_metrics("counts", audits.count_table_rows(club_tables)),
        "audit": audit_df,
    }
    layer = publish_layer(spark, club_tables, f"{output}/resolved")
    stage_metrics["resolve"] = _compute_control_totals(layer).withColumn(
        "value", F.col("value").cast("double")
    )
    stage_metrics["segment"] = _compute_segment_metrics(club_tables, layer)

    report_df = union_all(
        df.withColumn("stage", F.lit(stage)) for stage, df in stage_metrics.items()
    )
    key_columns = ["section", "dimension", "metric"]
    stage_order = F.array_position(F.lit(list(stage_metrics)), F.col("stage"))
    report_df = sort_small_report(
        report_df.select("stage", *key_columns, "value"), stage_order, *key_columns
    )
    return publish_and_read(spark, f"{output}/report", {"season_report": report_df})[
        "season_report"
    ]


def _validate_and_publish(
    spark: SparkSession, data_dir: str, output: str
) -> ClubTables:
    raw_tables = ClubTables.read(spark, data_dir)
    checks = [partial(integrity.key_violations, raw_tables)]
    checks += [
        partial(missing_columns, spark, data_dir, name) for name in CLUB_TABLE_SCHEMAS
    ]
    key_results, *missing_per_table = concurrently(spark, lambda check: check(), checks)
    missing_names = [
        f"{table}.{name}"
        for table, names in zip(CLUB_TABLE_SCHEMAS, missing_per_table)
        for name in names
    ]
    if missing_names:
        raise InvalidEstateError(f"Missing columns: {', '.join(missing_names)}")
    failed_checks = [check for check in key_results if check.violations]
    if failed_checks:
        messages = sorted(
            f"{table} {rule} ({count})" for table, rule, count in failed_checks
        )
        raise InvalidEstateError(f"Broken rules: {', '.join(messages)}")
    fact_tables = {
        name: add_partition_column(raw_tables.table(name), raw_tables.products)
        for name in RAW_FACT_TABLES
    }
    return ClubTables.read(
        spark, publish_tables(spark, output, raw_tables.tables() | fact_tables)
    )


def _compute_key_metrics(season: Season, orphans_df: DataFrame) -> DataFrame:
    """Return ``metric, value`` for the counts, attendance, spend and segments a repair can affect.

    ``orphans_df`` holds the ``scans`` count of each barcode that matches no ticket line in ``season``.
    """
    season_lines_df = materialize(
        season.season_lines.select(
            *resolution.BARCODE_KEY, *resolution.LINE_KEY, "purchaser_fan_id"
        )
    )
    naive_visits_df = segments.naive_visits(
        resolution.aggregate_barcode_visits(season.in_window.scans), season_lines_df
    )
    # All scans are already resolved for the visit count, so the lapse window needs no separate joins.
    comparison_df = segments.compare_segments(
        segments.get_held_seats(season_lines_df),
        naive_visits_df,
        season.attendance,
        season.window,
    )
    total_spend = sum_or_zero(F.when(spend.is_purchase(), F.col("value_cents")))
    metric_dfs = [
        audits.count_table_rows(season, "scans", "transfers"),
        orphans_df.agg(sum_or_zero("scans").alias("orphan_scans")),
        season.attendance.agg(F.count("*").alias("visits")),
        season.cashless.agg(
            F.count("*").alias("cashless"), total_spend.alias("spend_cents")
        ),
        segments.segment_impact(comparison_df).drop("pct_of_true_segment_missed"),
    ]
    return union_all(unpivot_metrics(df, value_type="long") for df in metric_dfs)


def _compute_control_totals(layer: ResolvedLayer) -> DataFrame:
    outcome_counts_df = resolution.count_by_resolution(layer.v_scan_resolved).toDF(
        "metric", "value"
    )
    date_coverage_df = _to_section_metrics(
        "payment_dates",
        cleaning.compute_parse_coverage(layer.v_transaction_clean),
        "long",
    )
    return date_coverage_df.unionByName(
        outcome_counts_df.withColumn("section", F.lit("resolution"))
    )


def _compute_segment_metrics(
    club_tables: ClubTables, layer: ResolvedLayer
) -> DataFrame:
    window_ids = catalogue.get_recent_fixture_ids(club_tables.products)
    season_lines_df = catalogue.filter_products_by_type(
        layer.v_ticket_line_clean, catalogue.SEASON_TICKET
    )
    visits_df = materialize(
        layer.v_scan_resolved.filter(F.col("product_id").isin(window_ids))
        .select(*resolution.SEAT, "purchaser_fan_id", "attendee_fan_id")
        .distinct()
    )
    season_ticket_visits_df = visits_df.join(
        season_lines_df.select(resolution.LINE_KEY), resolution.LINE_KEY, "semi"
    )
    comparison_df = segments.compare_segments(
        segments.get_held_seats(season_lines_df),
        resolution.select_visits_by_role(season_ticket_visits_df, "purchaser_fan_id"),
        resolution.select_visits_by_role(visits_df),
        window_ids,
    )
    unattributable_df = segments.count_unattributable_scans(
        club_tables.scans_at(window_ids), window_ids
    )
    fixable_df = _to_section_metrics("fixable", segments.segment_impact(comparison_df))
    return fixable_df.unionByName(_to_section_metrics("unfixable", unattributable_df))


def _to_section_metrics(
    name: str, metrics_df: DataFrame, value_type: str = "double"
) -> DataFrame:
    return unpivot_metrics(
        metrics_df.withColumn("section", F.lit(name)), "section", value_type=value_type
    )
