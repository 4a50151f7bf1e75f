"""Tests for jobs on sparse datasets with missing guests, matches or renewal outcomes."""

import pytest

from tests.support.awkward import PRODUCTS, generate_edge_case_tables
from tests.support.promises import CHECKS
from tests.support.sessions import running_jobs
from tests.support.tables import (
    assert_same_rows,
    to_pandas,
    run_specification,
    write_input_tables,
)
from turnout.plans import defects

CALENDAR_JOBS = [
    "compare_segments",
    "segment_after_account_merge",
    "rolling_lapsed_segment",
    "window_size_sensitivity",
    "holder_absence_streaks",
    "season_seat_usage",
    "stream_lapsed_segment",
    "renewal_risk_model",
    "holder_attendance_forecast",
    "holder_attendance_mixture",
]


@pytest.fixture(scope="module", params=[0, 2], ids=["no matches", "two matches"])
def short_season(request, spark, tmp_path_factory):
    table_overrides = {
        "product_catalogue": PRODUCTS[: 2 + request.param],
        "renewal_outcome": [],
    }
    input_dir = write_input_tables(
        tmp_path_factory.mktemp("short"),
        **generate_edge_case_tables(seed=1) | table_overrides
    )
    with running_jobs(spark, CALENDAR_JOBS, input_dir, {}) as runs:
        yield input_dir, runs


@pytest.mark.parametrize("job", CALENDAR_JOBS)
def test_holders_are_scored_on_available_matches(short_season, job):
    input_dir, runs = short_season
    rows = runs[job].result().rows
    if job in CHECKS:
        CHECKS[job](to_pandas(rows), input_dir)
    else:
        assert_same_rows(rows, run_specification(input_dir, job))


def test_no_guests_yields_no_transfers_and_null_seat_share_recipients(spark, tmp_path):
    input_dir = write_input_tables(
        tmp_path, **generate_edge_case_tables() | {"fan": []}
    )
    assert defects.inject_transfers(spark, input_dir).isEmpty()
    shares = defects.inject_seat_shares(spark, input_dir).collect()
    assert {share.to_fan_id for share in shares} == {None}
