"""Test that jobs that write tables are idempotent, including when rerun after a failure."""

from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest

from tests.support.sessions import get_table_scans
from tests.support.tables import assert_same_rows, run_specification
from turnout.plans import live, publishing
from turnout.plans.fixture_store import FixtureStore
from turnout.plans.season import Season
from turnout.sources import files
from turnout.streaming.attendance_store import AttendanceStore


class SimulatedFailure(Exception):
    pass


@pytest.fixture
def stops(monkeypatch):
    """Map each output directory to the number of publishes that succeed before a one-time failure."""
    remaining_publishes = {}
    original_write = files.write_bytes

    def write_or_fail(spark, path, content):
        for output_dir in list(remaining_publishes):
            if path.startswith(f"{output_dir}/") and "/_published/" in path:
                remaining_publishes[output_dir] -= 1
                if remaining_publishes[output_dir] == -1:
                    raise SimulatedFailure
        original_write(spark, path, content)

    monkeypatch.setattr(files, "write_bytes", write_or_fail)
    return remaining_publishes


def get_file_mtimes(output_dir) -> dict[Path, int]:
    return {
        path: path.stat().st_mtime_ns
        for path in Path(output_dir).rglob("*")
        if path.is_file()
    }


def test_season_report_runs_audit_before_writing_resolved_layer(
    spark, small_season, tmp_path, monkeypatch
):
    original_report = publishing.audits.defect_report
    failing_predicate = "raise_error('audit failed') IS NULL"
    monkeypatch.setattr(
        publishing.audits,
        "defect_report",
        lambda tables: original_report(tables).filter(failing_predicate),
    )
    with pytest.raises(Exception, match="audit failed"):
        publishing.season_report(spark.newSession(), small_season, str(tmp_path))
    assert [path.name for path in tmp_path.iterdir()] == ["estate"]


def test_refresh_recovers_from_failure_and_is_noop_when_repeated(
    spark, awkward_season, tmp_path, stops
):
    expected = run_specification(awkward_season, "refresh_attendance")

    def fail_and_rerun(publishes_before_failure):
        output_dir = f"{tmp_path}/{publishes_before_failure}"
        stops[output_dir] = publishes_before_failure
        with pytest.raises(SimulatedFailure):
            live.refresh_attendance(spark, awkward_season, output_dir)
        assert_same_rows(
            live.refresh_attendance(spark, awkward_season, output_dir), expected
        )
        mtimes_before = get_file_mtimes(output_dir)
        assert_same_rows(
            live.refresh_attendance(spark, awkward_season, output_dir), expected
        )
        assert get_file_mtimes(output_dir) == mtimes_before
        return AttendanceStore(spark, output_dir).read()

    with ThreadPoolExecutor(3) as pool:
        first_df, *other_dfs = pool.map(fail_and_rerun, (1, 3, 4))
    for attendance_df in other_dfs:
        assert_same_rows(attendance_df, first_df)


def test_fixture_partitions_are_read_and_reloaded_independently(
    spark, small_season, empty_season, tmp_path
):
    season = Season.read(spark, small_season)
    store = FixtureStore(spark, str(tmp_path))
    store.load(season)
    initial_mtimes = get_file_mtimes(tmp_path)
    unchanged_id, emptied_id = season.window[:2]

    store.reload(season, unchanged_id)
    inventory_df = store.inventory(season.products)
    assert_same_rows(
        inventory_df, run_specification(small_season, "store_facts_by_fixture")
    )
    assert_same_rows(store.read("cashless_transaction"), season.cashless)
    window_scans_df = store.read("access_scan", season.window)
    assert all(
        " IN (" in table_scan["PartitionFilters"]
        for table_scan in get_table_scans(window_scans_df, "access_scan")
    )
    assert_same_rows(window_scans_df, season.in_window.scans)

    store.reload(
        season.replacing(access_scan=Season.read(spark, empty_season).scans), emptied_id
    )
    other_products_filter = f"product_id IS DISTINCT FROM {emptied_id}"
    assert_same_rows(
        store.read("access_scan"), season.scans.filter(other_products_filter)
    )
    assert store.read("resolved_scans", [emptied_id]).isEmpty()
    assert initial_mtimes.items() <= get_file_mtimes(tmp_path).items()
    with pytest.raises(ValueError, match="not in the catalogue"):
        store.reload(season, -1)
