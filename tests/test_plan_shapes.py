"""Tests that the jobs produce physical plans that scale to large tables."""

import inspect
import re

import pytest

from shipshelf.cli import discover_jobs
from tests.support.tables import get_dataset_path

PLAN_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.maxMetadataStringLength": "9999",
}
JOBS = discover_jobs()
READ_ONLY_JOBS = [
    name
    for name, job in JOBS.items()
    if inspect.signature(job).parameters.keys() & {"source", "output"} == {"source"}
]


@pytest.fixture(scope="module")
def plan_of(spark):
    """Return a function that renders a job's physical plan with automatic broadcast joins disabled."""
    session = spark.newSession()
    for name, value in PLAN_SETTINGS.items():
        session.conf.set(name, value)
    return (
        lambda job: JOBS[job](session, get_dataset_path("sf0.001"))
        ._jdf.queryExecution()
        .executedPlan()
        .toString()
    )


@pytest.mark.side_by_side
@pytest.mark.parametrize("name", READ_ONLY_JOBS)
def test_plans_avoid_cartesian_joins_and_row_wise_python_udfs(plan_of, name):
    assert not re.search(
        "CartesianProduct|BroadcastNestedLoopJoin|BatchEvalPython", plan_of(name)
    )


@pytest.mark.parametrize(
    ("name", "shuffles"),
    [
        ("changed_file_types", 0),
        ("evidence_triage", 0),
        ("provenance_lineage", 0),
        ("run_outcomes", 0),
        ("trace_critical_path", 0),
        ("plan_confidence_adjustment", 1),
        ("suite_durations", 1),
        ("suite_pass_rates", 1),
    ],
)
def test_plans_have_expected_shuffle_count(plan_of, name, shuffles):
    assert plan_of(name).count("Exchange ") == shuffles


@pytest.mark.parametrize(
    "name",
    ["product_search", "related_products", "suite_flakiness", "trace_error_search"],
)
def test_window_group_limit_applies_before_shuffle(plan_of, name):
    assert re.search("WindowGroupLimit .* Partial", plan_of(name))


@pytest.mark.parametrize(
    ("name", "unneeded"),
    [
        ("diagnosis_grounding", "message|probable_cause|agent_reply"),
        ("evidence_by_level", "message|diagnoses"),
        ("failure_pattern_cube", "evidence|probable_cause"),
        ("plan_validation", "reason|results|contract_json"),
        ("span_latency_percentiles", "tags|logs|processes"),
        ("suite_pass_rates", "duration_seconds|contract_json"),
        ("top_rated_products", "description|comment"),
        ("trace_critical_path", "tags|logs|processes"),
    ],
)
def test_large_unused_columns_are_pruned(plan_of, name, unneeded):
    schemas = re.findall("ReadSchema: (.*)", plan_of(name))
    assert schemas
    assert not any(re.search(unneeded, schema) for schema in schemas)


@pytest.mark.parametrize(
    ("name", "condition"),
    [
        ("preview_error_counts", "EqualTo(type,Error)"),
        ("run_outcomes", "EqualTo(kind,TestRun)"),
    ],
)
def test_predicates_are_pushed_down(plan_of, name, condition):
    assert condition in plan_of(name)
