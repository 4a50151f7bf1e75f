"""Synthetic cases with hand-computed results for scan capture, duplicates, revenue and long windows."""

import json

import pyarrow.parquet as pq
import pytest

from tests.support.sessions import (
    LARGE_SCALE_CONF,
    get_executed_plan,
    get_physical_plan,
    new_session_with_conf,
)
from tests.support.tables import (
    assert_same_rows,
    run_specification,
    to_sorted_tuples,
    write_input_tables,
)
from turnout.plans import publishing, quality, renewals, spending, ticketing, visits
from turnout.scaling.hot_keys import HOT_KEY_ROWS_SETTING
from turnout.sources.estate import ClubTables
from turnout.sources.versions import get_published_dir

NOON = "2024-05-01 12:00:00"
CATALOGUE = [
    (1, "Ajax", "Match", "2024-05-10 15:00:00"),
    (2, "Benfica", "Match", "2024-05-20 15:00:00"),
    (3, "Season", "SeasonTicket", NOON),
    (4, "Parking Ajax", "Parking", NOON),
    (5, "Voucher Ajax and Benfica", "Voucher", NOON),
]


def lines(*rows):
    """Build active ticket lines from (product ID, barcode, price, transaction ID) tuples."""
    columns = ("product_id", "ticket_identifier", "price", "transaction_id")
    return [
        {
            "ticket_line_id": n,
            "purchaser_fan_id": n,
            "status": 1,
            **dict(zip(columns, row)),
        }
        for n, row in enumerate(rows)
    ]


def scans(*barcodes, product=1):
    return [(n, product, barcode) for n, barcode in enumerate(barcodes)]


def make_sale(cashless_id, order_reference, occurred_at=NOON, product=1, value=300):
    return {
        "cashless_id": cashless_id,
        "product_id": product,
        "order_reference": order_reference,
        "status": "V",
        "action": "withdraw",
        "value_cents": value,
        "occurred_at": occurred_at,
    }


def test_no_shows_report_lower_and_upper_bounds(spark, tmp_path):
    input_dir = write_input_tables(
        tmp_path,
        product_catalogue=CATALOGUE,
        ticket_line=lines(
            (1, "ABC"), (1, "ONE"), (1, "ONE"), (1, "TWO"), (3, "TWO"), (1, "HOME")
        ),
        access_scan=scans("abc", "ONE", "TWO", "TWO", "TWO"),
    )
    # Tickets used: at most the misread one, one ONE and two TWO; at least one ONE and one TWO.
    assert to_sorted_tuples(visits.fixture_no_shows(spark, input_dir)) == [
        (1, 6, 3, 0, 1, 2, 4),
        (2, 1, 0, 0, 0, 1, 1),
    ]


def test_misread_barcode_gets_suggestion_only_for_unique_match(spark, tmp_path):
    input_dir = write_input_tables(
        tmp_path,
        ticket_line=lines(
            (1, "AB-1234567890"), (1, "AB-1299"), (1, "Xy"), (1, "Xy"), (1, None)
        ),
        access_scan=scans("ab-123", "AB-12", " xY ", " xY ", "Xy", "Xyz", "", None),
    )
    assert to_sorted_tuples(quality.misread_barcode_worklist(spark, input_dir)) == [
        ("", 1, 0, None),
        (" xY ", 2, 1, "Xy"),
        ("AB-12", 1, 2, None),
        ("Xyz", 1, 0, None),
        ("ab-123", 1, 1, "AB-1234567890"),
    ]


def test_duplicate_till_events_require_order_reference_and_valid_timestamp(
    spark, tmp_path
):
    events = [make_sale(n, "o_1_1") for n in (5, 2, 9)] + [
        make_sale(3, "o_1_1", value=301)
    ]
    events += [
        make_sale(10, None),
        make_sale(11, None),
        make_sale(12, "o_2_1", "?"),
        make_sale(13, "o_2_1", "?"),
    ]
    input_dir = write_input_tables(tmp_path, cashless_transaction=events)
    duplicates_df = spending.repeated_till_events(spark, input_dir)
    assert to_sorted_tuples(duplicates_df) == [
        (5, 2, 1, "o_1_1", 300),
        (9, 2, 1, "o_1_1", 300),
    ]


@pytest.mark.parametrize("settings", [{}, LARGE_SCALE_CONF])
def test_duplicate_till_event_detection_handles_hash_collisions(
    spark, tmp_path, settings
):
    # Hashing skips nulls, so event 1 collides with events 2 and 3.
    events = [make_sale(1, "o_1_1") | {"action": None}]
    events += [make_sale(n, "o_1_1") | {"status": None, "action": "V"} for n in (2, 3)]
    events += [make_sale(n, "o_2_1", product=None) for n in (4, 4, 5, 5, None)]
    events += [make_sale(n, "o_3_1") for n in range(10, 40)]
    input_dir = write_input_tables(tmp_path, cashless_transaction=events)
    duplicates_df = spending.repeated_till_events(
        new_session_with_conf(spark, settings), input_dir
    )
    assert to_sorted_tuples(duplicates_df) == [
        (3, 2, 1, "o_1_1", None),
        *[(5, 4, None, "o_2_1", 300)] * 2,
        *[(n, 10, 1, "o_3_1", 300) for n in range(11, 40)],
    ]
    assert "cashless_transaction.parquet" not in get_physical_plan(duplicates_df)


def test_heavily_duplicated_till_event_is_salted_regardless_of_compressed_size(
    spark, tmp_path
):
    events = [make_sale(1, "o_1_1"), *[make_sale(2, "o_1_1")] * 3000]
    input_dir = write_input_tables(tmp_path, cashless_transaction=events)
    session = new_session_with_conf(spark, {HOT_KEY_ROWS_SETTING: "1000"})
    duplicates_df = spending.repeated_till_events(session, input_dir)
    assert to_sorted_tuples(duplicates_df) == [(2, 1, 1, "o_1_1", 300)] * 3000
    assert "_left_salt" in get_physical_plan(duplicates_df)


def test_window_supports_any_number_of_fixtures(spark, tmp_path):
    matches = [
        (n, f"Match {n}", "Match", f"{n}-05-01 15:00:00") for n in range(2001, 2111)
    ]
    attendance = [
        ("A", 2010),
        ("B", 2011),
        *[("C", year) for year in range(2001, 2111)],
    ]
    input_dir = write_input_tables(
        tmp_path,
        product_catalogue=[*matches, CATALOGUE[2]],
        ticket_line=lines((3, "A"), (3, "B"), (3, "C")),
        ticket_transfer=[(1, 2011, 1, 9)],
        access_scan=[
            (n, year, barcode) for n, (barcode, year) in enumerate(attendance)
        ],
    )
    assert to_sorted_tuples(
        renewals.compare_segments(spark, input_dir, window=100)
    ) == [
        (0, 0, 0, 1, 1),
        (1, 1, 0, 0, 1),
        (2, 100, 100, 0, 0),
    ]


def test_revenue_statement_allocates_every_cent_exactly_once(spark, tmp_path):
    ticket_sales = [
        (1, None, 10.0),
        (3, None, -1.01),
        (4, None, 2.0),
        (5, None, 0.125),
        (99, None, 1.0),
    ]
    input_dir = write_input_tables(
        tmp_path,
        product_catalogue=CATALOGUE,
        fan=[(1,)],
        ticket_line=lines(*ticket_sales, (1, None, float("inf"))),
        cashless_transaction=[
            make_sale(1, "o_1_1"),
            make_sale(2, "o_7_1", value=40),
            make_sale(3, None, NOON, 4),
        ],
    )
    assert to_sorted_tuples(spending.fixture_revenue_statement(spark, input_dir)) == [
        (None, 0, -1, 113, 300, 300, 412),
        (1, 1000, -50, 200, 340, 40, 1490),
        (2, 0, -50, 0, 0, 0, -50),
    ]


def test_sales_pace_is_compared_with_earlier_fixtures_at_same_lead_time(
    spark, tmp_path
):
    input_dir = write_input_tables(
        tmp_path,
        product_catalogue=CATALOGUE,
        ticket_transaction=[
            {"transaction_id": n, "payment_date": f"{n:02}/05/2024 23:59"}
            for n in (1, 11, 15)
        ],
        ticket_line=lines(
            *[(1, None, 0.0, day) for day in (1, 1, 11, 99)], (2, None, 0.0, 15)
        ),
    )
    assert to_sorted_tuples(ticketing.ticket_sales_pace(spark, input_dir)) == [
        (1, None, 1, None, None),
        (1, -1, 1, 3, None),
        (1, 9, 2, 2, None),
        (2, 5, 1, 1, 2.0),
    ]


def test_repair_applies_fixes_logs_them_and_reports_metrics(spark, tmp_path):
    input_dir = write_input_tables(
        tmp_path / "in",
        product_catalogue=CATALOGUE,
        ticket_line=lines((3, "SEAT"), (3, "IDLE")),
        ticket_transfer=[(1, None, None, 7)] * 3,
        access_scan=scans("sea", "staff", None),
        cashless_transaction=[make_sale(1, "o_1_1"), make_sale(2, "o_1_1")],
    )
    assert to_sorted_tuples(
        publishing.repair_estate(spark, input_dir, f"{tmp_path}/out")
    ) == [
        ("cashless", 2, 1),
        ("missed_by_naive", 0, 0),
        ("naive_segment_size", 2, 1),
        ("orphan_scans", 2, 1),
        ("resolved_segment_size", 2, 1),
        ("scans", 3, 3),
        ("spend_cents", 600, 300),
        ("transfers", 3, 1),
        ("visits", 0, 1),
    ]
    repaired_dir = get_published_dir(spark, f"{tmp_path}/out")
    repair_log = to_sorted_tuples(
        spark.read.parquet(f"{repaired_dir}/repair_log.parquet")
    )
    assert [(reason, detail) for _, reason, _, detail in repair_log] == [
        ("misread_barcode", "SEAT"),
        ("repeated_till_event", "1"),
        *[("repeated_transfer", None)] * 2,
    ]
    assert (
        json.loads(repair_log[0][2])
        == pq.read_table(f"{input_dir}/access_scan.parquet").to_pylist()[0]
    )


@pytest.mark.parametrize("settings", [{}, LARGE_SCALE_CONF])
def test_repair_metrics_handle_edge_cases_and_resolve_each_dataset_once(
    spark, tmp_path, settings
):
    matches = [
        (n, f"Match {n}", "Match", f"{n}-05-01 15:00:00") for n in range(2001, 2006)
    ]
    ticket_lines = lines((3, "EARLY"), (3, "LENT"), (3, "NOWHERE"), (3, None))
    input_dir = write_input_tables(
        tmp_path,
        product_catalogue=[*matches, CATALOGUE[2]],
        ticket_line=[
            *ticket_lines,
            *[ticket_lines[1]] * 12,
            {"product_id": 3, "ticket_identifier": "NOBODY"},
        ],
        ticket_transfer=[(1, 2005, 1, 9), (None,), (None,)],
        access_scan=[
            *scans("EARLY", product=2001),
            *scans("lent", "NOBODY", None, product=2005),
            *scans("NOWHERE", product=None),
        ],
        cashless_transaction=[*[make_sale(n, "o_1_1") for n in (1, 1, 2)], (3,)],
    )
    metrics_df = publishing.repair_estate(
        new_session_with_conf(spark, settings), input_dir
    )
    assert to_sorted_tuples(metrics_df) == [
        ("cashless", 4, 3),
        ("missed_by_naive", 0, 1),
        ("naive_segment_size", 4, 3),
        ("orphan_scans", 1, 0),
        ("resolved_segment_size", 4, 4),
        ("scans", 5, 5),
        ("spend_cents", 900, 600),
        ("transfers", 3, 2),
        ("visits", 2, 3),
    ]
    plan = get_executed_plan(metrics_df)
    assert "fan.parquet" not in plan and "ticket_transaction.parquet" not in plan
    assert plan.count("cashless_transaction.parquet") == 2
    assert plan.count(f"{input_dir}/ticket_line.parquet") == 1


def test_repair_matches_worklists_and_is_idempotent(spark, small_season, tmp_path):
    publishing.repair_estate(spark, small_season, str(tmp_path))
    repaired_dir = get_published_dir(spark, str(tmp_path))
    repaired = ClubTables.read(spark, repaired_dir)
    original = ClubTables.read(spark, small_season)

    worklist = (
        run_specification(small_season, "misread_barcode_worklist")
        .drop_null()
        .to_pydict()
    )
    corrections = dict(
        zip(worklist["ticket_identifier"], worklist["suggested_identifier"])
    )
    duplicate_ids = run_specification(small_season, "repeated_till_events")[
        "cashless_id"
    ].to_pylist()
    assert corrections and duplicate_ids
    corrected_scans_df = original.scans.replace(corrections, subset="ticket_identifier")
    assert_same_rows(repaired.scans, corrected_scans_df)
    events_df = original.cashless
    assert_same_rows(
        repaired.cashless, events_df.filter(~events_df.cashless_id.isin(duplicate_ids))
    )
    assert_same_rows(repaired.transfers, original.transfers.distinct())
    assert (
        publishing.repair_estate(spark, repaired_dir)
        .filter("value_before != value_after")
        .isEmpty()
    )
