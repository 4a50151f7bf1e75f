"""Validate each job against its SQL specification, or its invariants where SQL cannot express it.

The jobs run on a sample season, an empty season, and an edge-case season. The edge-case season
uses the large-scale configuration so that every hot key is salted.
"""

import pytest

from tests.support.promises import CHECKS
from tests.support.sessions import LARGE_SCALE_CONF, running_jobs
from tests.support.tables import assert_same_rows, to_pandas, run_specification
from turnout.cli import discover_jobs
from turnout.plans.specifications import list_relation_names

CONF_BY_DATASET = {
    "medium_season": {},
    "awkward_season": LARGE_SCALE_CONF,
    "empty_season": {},
}

# Physical operators that compare every pair of rows or evaluate row-at-a-time Python UDFs.
UNSCALABLE_OPERATORS = [
    "CartesianProduct",
    "BroadcastNestedLoopJoin",
    "BatchEvalPython",
]


@pytest.fixture(scope="module", params=CONF_BY_DATASET)
def season(request, spark):
    """Yield an input directory and the runs of all jobs selected for testing against it."""
    input_dir = request.getfixturevalue(request.param)
    selected_jobs = dict.fromkeys(
        item.callspec.params["job"]
        for item in request.session.items
        if item.module is request.module
        and item.callspec.params["season"] == request.param
    )
    with running_jobs(
        spark, selected_jobs, input_dir, CONF_BY_DATASET[request.param]
    ) as runs:
        yield input_dir, runs


@pytest.mark.parametrize(
    "job", [name for name in discover_jobs() if name in list_relation_names()]
)
def test_job_matches_sql_specification(season, job):
    input_dir, runs = season
    assert_same_rows(runs[job].result().rows, run_specification(input_dir, job))


@pytest.mark.parametrize("job", CHECKS)
def test_job_satisfies_invariants(season, job):
    input_dir, runs = season
    CHECKS[job](to_pandas(runs[job].result().rows), input_dir)


@pytest.mark.parametrize("job", discover_jobs())
def test_job_runs_without_unscalable_operators(season, job):
    _, runs = season
    assert [
        name for name in UNSCALABLE_OPERATORS if name in runs[job].result().plan
    ] == []
