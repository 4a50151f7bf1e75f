"""End-to-end tests on a small, hand-checkable season that covers every scan resolution branch."""

import pytest

from tests.support.tables import to_sorted_tuples, write_input_tables
from turnout.plans import publishing, quality, renewals, ticketing, visits
from turnout.plans.resolved_layer import open_layer
from turnout.plans.season import Season

PRODUCTS = [
    (1, "Season pass", "SeasonTicket", "2025-08-01 00:00:00"),
    *[(10 * n, f"Match {n}", "Match", f"2025-09-0{n} 16:00:00") for n in range(1, 6)],
    (51, "Parking Match 5", "Parking", "2025-09-05 16:00:00"),
    (52, "Voucher Match 5", "Voucher", "2025-09-05 16:00:00"),
]
LINE_COLUMNS = (
    "ticket_line_id product_id status purchaser_fan_id category_label ticket_identifier"
)
LINES = [
    (
        1,
        1,
        1,
        1,
        "Adult",
        "S1",
    ),  # attends and re-enters; shares the seat for another match
    (2, 1, 1, 2, "Volwassene ", "S2"),  # shares the seat but never attends
    (3, 1, None, 3, "youth", "S3"),  # attended only before the window
    (4, 1, 2, 4, "Senioren", "S4"),  # cancelled, but still counts as a holder
    (5, 1, 1, 5, "Jeune", "S5"),  # has both a seat share and a full transfer
    (6, 1, 1, 6, "ADULT", "S6"),  # attends on another fan's ticket
    (7, 50, 1, 7, "Uitnodiging", "M7"),
    (8, 20, 9, 7, "VIP", "M8"),
    (9, 99, 1, 9, None, "M9"),  # unknown product
]
TRANSFERS = [
    (2, 30, 2, 8),
    (5, None, 5, 9),
    (5, 40, 5, 8),
    (7, None, 7, 6),
    (1, 50, 1, 8),
]
# (scan ID, product ID, barcode, expected attendee, expected resolution)
SCANS = [
    (1, 20, "S1", 1, "resolved_purchaser"),
    (2, 20, "S1", 1, "resolved_purchaser"),
    (3, 30, "S2", 8, "resolved_seat_share"),
    (4, 10, "S3", 3, "resolved_purchaser"),
    (5, 40, "S5", 8, "resolved_seat_share"),
    (6, 50, "S5", 9, "resolved_transfer"),
    (7, 50, "M7", 6, "resolved_transfer"),
    (8, 20, "M8", 7, "resolved_purchaser"),
    (9, 30, None, None, "unattributable_no_identifier"),
    (10, 10, None, None, "unattributable_no_identifier"),
    (11, 40, "ZZ", None, "unattributable_orphan_identifier"),
    (12, 30, "M9", 9, "resolved_purchaser"),
]


def write_example(data_dir, transfers=TRANSFERS):
    return write_input_tables(
        data_dir,
        product_catalogue=PRODUCTS,
        ticket_line=[dict(zip(LINE_COLUMNS.split(), line)) for line in LINES],
        ticket_transfer=transfers,
        access_scan=[scan[:3] for scan in SCANS],
    )


@pytest.fixture(scope="module")
def example(tmp_path_factory):
    return write_example(tmp_path_factory.mktemp("example"))


def test_resolution_prefers_share_then_transfer_then_purchaser_and_keeps_all_scans(
    spark, example
):
    resolved_df = visits.resolve_scans(spark, example)
    columns = [
        "scan_id",
        "product_id",
        "ticket_identifier",
        "attendee_fan_id",
        "resolution",
    ]
    assert to_sorted_tuples(resolved_df.select(*columns)) == SCANS


def test_attendance_deduplicates_re_entries(spark, example):
    expected = [(1, 20), (3, 10), (6, 50), (7, 20), (8, 30), (8, 40), (9, 30), (9, 50)]
    assert to_sorted_tuples(visits.fan_attendance(spark, example)) == expected


def test_cleaning_drops_only_lines_with_unknown_product(spark, example):
    cleaned_df = ticketing.clean_ticket_lines(spark, example)
    assert to_sorted_tuples(
        cleaned_df.select("ticket_line_id", "category", "status_label")
    ) == [
        (1, "Adult", "live"),
        (2, "Adult", "live"),
        (3, "Youth", "unclassified"),
        (4, "Senior", "cancelled"),
        (5, "Youth", "live"),
        (6, "Adult", "live"),
        (7, "Invitation", "live"),
        (8, "Unmapped", "other"),
    ]


def test_window_is_last_four_matches_excluding_ancillary_products(spark, example):
    assert Season.read(spark, example).window == [50, 40, 30, 20]


def test_segment_comparison_shows_false_positives_and_false_negatives(spark, example):
    assert to_sorted_tuples(renewals.compare_segments(spark, example)) == [
        (1, 1, 1, 0, 0),
        (2, 1, 0, 0, 1),
        (3, 0, 0, 1, 1),
        (4, 0, 0, 1, 1),
        (5, 2, 0, 0, 1),
        (6, 0, 1, 1, 0),
    ]


def test_missed_holder_count_is_not_the_segment_size_difference(spark, example):
    assert to_sorted_tuples(renewals.segment_impact(spark, example)) == [
        (3, 4, 2, 50.0)
    ]


def test_longer_window_excludes_early_attendee_from_lapsed_segment(spark, example):
    assert to_sorted_tuples(renewals.segment_impact(spark, example, window=5)) == [
        (2, 3, 2, 66.7)
    ]
    assert to_sorted_tuples(
        renewals.unattributable_in_window(spark, example, window=5)
    ) == [(2, 12, 16.67)]


def test_unknown_barcode_is_not_counted_as_missing(spark, example):
    assert to_sorted_tuples(renewals.unattributable_in_window(spark, example)) == [
        (1, 10, 10.0)
    ]
    audit_df = quality.audit_scan_identifiers(spark, example)
    assert to_sorted_tuples(audit_df) == [
        ("A. scans with no ticket identifier", 12, 2, 16.67)
    ]


def test_rebuild_replaces_views_without_affecting_existing_readers(
    spark, example, empty_season, tmp_path
):
    writer_session = spark.newSession()
    query = "SELECT product_id FROM v_fan_fixture_attendance WHERE fan_id = 8"
    publishing.build_resolved_layer(writer_session, example, str(tmp_path))
    assert to_sorted_tuples(writer_session.sql(query)) == [(30,), (40,)]

    reader_session = spark.newSession()
    open_layer(reader_session, str(tmp_path))
    publishing.build_resolved_layer(writer_session, empty_season, str(tmp_path))
    assert to_sorted_tuples(writer_session.sql(query)) == []
    assert to_sorted_tuples(reader_session.sql(query)) == [(30,), (40,)]


def test_second_transfer_causes_join_fanout_unless_latest_is_used(spark, tmp_path):
    data_dir = write_example(
        tmp_path, [*TRANSFERS, (7, None, 6, 2, "2025-09-04 12:00:00")]
    )

    def get_attendees(job):
        return to_sorted_tuples(
            job(spark, data_dir).filter("scan_id = 7").select("attendee_fan_id")
        )

    assert get_attendees(visits.resolve_scans) == [(2,), (6,)]
    assert get_attendees(visits.resolve_scans_latest) == [(2,)]
    assert to_sorted_tuples(visits.scan_fanout_audit(spark, data_dir)) == [
        (7, 50, 2, 1, 2)
    ]
