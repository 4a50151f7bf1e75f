"""Tests that streaming results do not depend on batching, input order, replays or failures."""

import os
import random
from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.errors import StreamingQueryException

from tests.support.awkward import generate_edge_case_tables
from tests.support.sessions import (
    LARGE_SCALE_CONF,
    get_physical_plan,
    new_session_with_conf,
)
from tests.support.tables import (
    assert_same_rows,
    run_specification,
    to_sorted_tuples,
    write_input_tables,
    write_table,
)
from turnout.operators import resolution, webhooks
from turnout.plans import live, publishing
from turnout.plans.season import Season
from turnout.sources.estate import read_table, stream_table
from turnout.sources.scratch import scratch_scope
from turnout.sources.versions import get_published_dir
from turnout.streaming.attendance_store import AttendanceStore
from turnout.streaming.feeds import TicketLineUpsertTable
from turnout.streaming.narrowing import TicketLookup
from turnout.streaming.tills import SpendSessions
from turnout.streaming.turnstiles import RepeatScanAlerts

STREAMED_TABLES = {
    live.stream_entry_to_purchase: ["access_scan", "cashless_transaction"],
    live.stream_scan_upsert: ["scan_webhook"],
    live.stream_resolve_scans: ["access_scan"],
    live.stream_capture_monitor: ["access_scan"],
    live.stream_repeat_scan_alerts: ["access_scan"],
    live.stream_lapsed_segment: ["access_scan"],
    live.stream_spend_sessions: ["cashless_transaction"],
}
NUM_INPUT_BATCHES = 3


def delete_last_commit(output_dir):
    """Simulate a crash after a batch was written but before it was committed to the checkpoint."""
    commits_dir = output_dir / "checkpoint" / "commits"
    last_batch_id = max(
        int(path.name) for path in commits_dir.iterdir() if path.name.isdigit()
    )
    for path in commits_dir.glob(f"*{last_batch_id}*"):
        path.unlink()


def run_in_deliveries(spark, job, folder):
    tables = generate_edge_case_tables()
    for name, rows in tables.items():
        random.Random(1).shuffle(rows)
        if name not in STREAMED_TABLES[job]:
            write_table(folder / "in" / f"{name}.parquet", name, rows)
    for batch_index in range(NUM_INPUT_BATCHES):
        for name in STREAMED_TABLES[job]:
            batch_rows = tables[name][batch_index::NUM_INPUT_BATCHES]
            write_table(
                folder / "in" / f"{name}.parquet" / f"{batch_index}.parquet",
                name,
                batch_rows,
            )
        result_df = job(spark, str(folder / "in"), str(folder / "out"))
        delete_last_commit(folder / "out")
    return result_df.toArrow()


@pytest.fixture(scope="module")
def delivered_results(spark, tmp_path_factory):
    session = new_session_with_conf(spark, {"spark.sql.shuffle.partitions": "3"})
    with ThreadPoolExecutor(len(STREAMED_TABLES)) as pool:
        yield {
            job: pool.submit(
                run_in_deliveries, session, job, tmp_path_factory.mktemp("stream")
            )
            for job in STREAMED_TABLES
        }


@pytest.mark.parametrize("job", STREAMED_TABLES)
def test_out_of_order_input_with_replays_matches_batch_result(
    delivered_results, awkward_season, job
):
    assert_same_rows(
        delivered_results[job].result(), run_specification(awkward_season, job.__name__)
    )


def test_late_scan_corrects_alert_after_failure_between_writes(
    spark, tmp_path, monkeypatch
):
    def write_scans(name, *scans):
        rows = [
            (scan_id, 1, "B", f"2024-05-01 {scan_time}", "G01")
            for scan_id, scan_time in scans
        ]
        write_table(
            tmp_path / "access_scan.parquet" / f"{name}.parquet", "access_scan", rows
        )

    def raise_storage_error(*_):
        raise OSError("storage is unavailable")

    alerts = RepeatScanAlerts(spark, str(tmp_path / "out"))
    write_scans("first", (1, "12:00:00"))
    write_scans("second", (2, "12:15:00"), (3, "12:30:01"))
    stream_df = stream_table(spark, str(tmp_path), "access_scan", files_per_batch=1)
    columns = ["scan_id", "previous_scan_id", "gap_seconds"]
    assert to_sorted_tuples(alerts.catch_up(stream_df).select(*columns)) == [
        (2, 1, 900)
    ]

    write_scans("late", (4, "12:14:00"))
    os.utime(tmp_path / "access_scan.parquet" / "late.parquet", (1, 1))
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(alerts.table, "upsert", raise_storage_error)
        alerts.catch_up(stream_df)
    assert to_sorted_tuples(alerts.catch_up(stream_df).select(*columns)) == [
        (2, 4, 60),
        (4, 1, 840),
    ]


def test_late_purchase_merges_two_sessions_in_running_stream(spark, tmp_path):
    def write_purchases(name, *purchase_times):
        rows = [
            (0, 1, "o_7_1", "V", "withdraw", 100, f"2024-05-01 {time}")
            for time in purchase_times
        ]
        path = tmp_path / "cashless_transaction.parquet" / f"{name}.parquet"
        write_table(tmp_path / "arriving.parquet", "cashless_transaction", rows)
        path.parent.mkdir(exist_ok=True)
        (tmp_path / "arriving.parquet").rename(path)

    sessions = SpendSessions(
        spark, str(tmp_path / "out"), spark.range(7, 8).toDF("fan_id")
    )
    write_purchases("first", "12:00:00", "12:40:00", "13:00:01")
    stream_df = stream_table(spark, str(tmp_path), "cashless_transaction")
    query = sessions.start(stream_df, every="1 second")
    try:
        query.processAllAvailable()
        assert to_sorted_tuples(sessions.read().select("purchases")) == [
            (1,),
            (1,),
            (1,),
        ]
        write_purchases("late", "12:20:00")
        query.processAllAvailable()
        assert to_sorted_tuples(sessions.read().select("purchases")) == [(1,), (3,)]
    finally:
        query.stop()


def test_ticket_line_merge_is_order_independent_and_idempotent(
    spark, awkward_season, tmp_path
):
    changes_df = read_table(spark, awkward_season, "ticket_line_change")
    original_df = read_table(spark, awkward_season, "ticket_line")
    for remainder in (2, 0, 1, 2):
        lines_table = TicketLineUpsertTable(spark, str(tmp_path), original_df)
        lines_table.absorb(changes_df.filter(f"change_id % 3 = {remainder}"))
    assert_same_rows(
        lines_table.read(),
        run_specification(awkward_season, "merge_ticket_line_changes"),
    )

    is_valid = "ticket_line_id IS NOT NULL AND change_type IN ('upsert', 'delete')"
    invalid_df = changes_df.filter(f"({is_valid}) IS NOT TRUE").distinct()
    assert_same_rows(lines_table.quarantine.read().drop("reason"), invalid_df)


def test_attendance_refresh_matches_full_rebuild_and_is_idempotent(
    spark, awkward_season, tmp_path
):
    season = Season.read(spark, awkward_season)
    corrected_dir = write_input_tables(
        tmp_path / "corrected",
        access_scan=run_specification(awkward_season, "stream_scan_upsert").to_pylist(),
        ticket_line=run_specification(
            awkward_season, "merge_ticket_line_changes"
        ).to_pylist(),
        ticket_transfer=generate_edge_case_tables()["ticket_transfer"],
    )
    new_scans_df = webhooks.get_latest_scans(
        webhooks.validate_deliveries(season.table("scan_webhook"))
    )
    store = AttendanceStore(spark, str(tmp_path / "out"))
    store.seed(season)
    for is_replay in (False, True):
        changes_df = store.refresh(
            season, new_scans_df, season.table("ticket_line_change")
        )
        assert changes_df.isEmpty() == is_replay
        assert_same_rows(
            store.read(), run_specification(corrected_dir, "fan_attendance")
        )


def test_ticket_lookup_uses_predicate_pushdown_for_small_batches(spark, awkward_season):
    season = Season.read(new_session_with_conf(spark, LARGE_SCALE_CONF), awkward_season)
    lookup = TicketLookup(season.lines, season.transfers)
    for condition in ("scan_id % 2 = 0", "scan_id IS NULL"):
        with scratch_scope(spark):
            batch_df = season.scans.filter(condition)
            lines_df, transfers_df = lookup.of(batch_df)
            assert_same_rows(
                resolution.resolve_scans(batch_df, lines_df, transfers_df),
                resolution.resolve_scans(batch_df, season.lines, season.transfers),
            )
    for df in lookup.of(season.scans):
        assert "In(barcode_hash" in get_physical_plan(df).partition("PushedFilters")[2]
        assert not df.isEmpty()


def test_published_tables_can_be_used_as_stream_source(spark, awkward_season, tmp_path):
    publishing.load_estate(spark, awkward_season, str(tmp_path))
    actual_df = live.stream_capture_monitor(
        spark, get_published_dir(spark, str(tmp_path))
    )
    assert_same_rows(
        actual_df, run_specification(awkward_season, "stream_capture_monitor")
    )
