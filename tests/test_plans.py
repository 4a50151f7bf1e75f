"""Tests for the query plan properties that determine the cost of the main jobs on large tables."""

import pytest

from tests.support.sessions import (
    LARGE_SCALE_CONF,
    get_physical_plan,
    get_table_scans,
    new_session_with_conf,
)
from tests.support.tables import assert_same_rows, run_specification
from turnout.operators import timeline
from turnout.plans import defects, publishing, quality, renewals, spending, ticketing
from turnout.plans.resolved_layer import open_layer
from turnout.sources.estate import ClubTables
from turnout.sources.scratch import materialize
from turnout.sources.versions import get_published_dir


@pytest.mark.parametrize(
    "job",
    [
        ticketing.clean_transactions,
        ticketing.clean_ticket_lines,
        ticketing.normalize_event_times,
        defects.inject_nulls,
        defects.inject_label_variants,
        defects.scramble_timestamps,
    ],
)
def test_row_level_jobs_do_not_shuffle(spark, small_season, job):
    assert " Exchange " not in get_physical_plan(job(spark, small_season))


@pytest.mark.parametrize("settings", [{}, LARGE_SCALE_CONF])
def test_fixture_window_filter_is_pushed_down_to_every_access_scan_read(
    spark, small_season, settings
):
    result_df = renewals.segment_impact(
        new_session_with_conf(spark, settings), small_season
    )
    for table_scan in get_table_scans(result_df, "access_scan"):
        assert "In(product_id" in table_scan["PushedFilters"]
        assert (
            table_scan["ReadSchema"]
            == "struct<product_id:bigint,ticket_identifier:string>"
        )


@pytest.mark.parametrize("settings", [{}, LARGE_SCALE_CONF])
def test_view_filter_is_pushed_down_through_salted_joins(
    spark, medium_season, settings
):
    session = new_session_with_conf(spark, settings)
    publishing.build_resolved_layer(session, medium_season)
    derby_df = session.sql(
        "SELECT * FROM v_fan_fixture_attendance WHERE product_id = 82300"
    )
    assert ("xxhash64" in get_physical_plan(derby_df)) == bool(settings)
    for table_scan in get_table_scans(derby_df, "access_scan"):
        assert "EqualTo(product_id,82300)" in table_scan["PushedFilters"]
        assert "gate" not in table_scan["ReadSchema"]


def test_published_scan_tables_use_partition_pruning(spark, small_season, tmp_path):
    session = spark.newSession()
    publishing.season_report(session, small_season, str(tmp_path))
    impact_df = renewals.segment_impact(
        session, get_published_dir(session, f"{tmp_path}/estate")
    )
    assert_same_rows(impact_df, run_specification(small_season, "segment_impact"))
    for table_scan in get_table_scans(impact_df, "access_scan"):
        assert " IN (" in table_scan["PartitionFilters"]

    layer = open_layer(session, f"{tmp_path}/resolved")
    assert_same_rows(
        layer.v_scan_resolved, run_specification(small_season, "resolve_scans")
    )
    derby_df = layer.v_fan_fixture_attendance.filter("product_id = 82300")
    fixture_partition_scan, null_partition_scan = get_table_scans(
        derby_df, "resolved_scans"
    )
    assert "= 82300" in fixture_partition_scan["PartitionFilters"]
    assert "isnull(product_part" in null_partition_scan["PartitionFilters"]


def test_seat_share_sampling_reads_ticket_lines_once_after_computing_quotas(
    spark, small_season
):
    assert (
        len(
            get_table_scans(
                defects.inject_seat_shares(spark, small_season), "ticket_line"
            )
        )
        == 1
    )


def test_audit_prunes_unused_columns(spark, small_season):
    plan = get_physical_plan(quality.audit_cashless_references(spark, small_season))
    assert "ReadSchema: struct<order_reference:string>" in plan


def test_till_event_strings_are_parsed_once(spark, small_season):
    assert (
        get_physical_plan(spending.spend_per_fan(spark, small_season)).count("RLIKE")
        == 2
    )


def test_timeline_deduplicates_and_numbers_events_in_one_shuffle(spark, small_season):
    events_df = timeline.build_activity_events(ClubTables.read(spark, small_season))
    assert "Aggregate" not in get_physical_plan(events_df)
    assert (
        get_physical_plan(timeline.number_events_per_fan(materialize(events_df))).count(
            " Exchange "
        )
        == 1
    )
