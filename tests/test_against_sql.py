"""Check that each job expressible in SQL matches its reference query run on a single machine."""

from pathlib import Path

import pytest
from pyspark.sql import SparkSession

import shipshelf
from shipshelf.cli import JOB_PACKAGES, discover_jobs
from tests.support.tables import (
    DISTRIBUTED_SETTINGS,
    assert_same_rows,
    get_dataset_path,
    load_library_sql,
    run_sql,
)

JOBS = discover_jobs()
LIBRARY = Path(shipshelf.__file__).parent
STATEMENTS = sorted(
    path.stem
    for package in JOB_PACKAGES
    for path in LIBRARY.glob(f"{package}/sql/*.sql")
)

# Maps statements not named after their job to the job name and the free-form columns they omit.
PARTIAL_STATEMENTS = {
    "analysis_file_counts": ("pr_diff_analysis", ["comment_body"]),
    "captured_evidence": ("failure_report_capture", ["evidence_id"]),
    "exact_daily_failing_previews": ("daily_failing_previews", []),
    "export_positions": ("catalog_json_export", ["doc"]),
    "rule_categories": ("rule_diagnosis", ["component", "severity", "probable_cause"]),
    "telling_spans": ("trace_evidence_capture", ["message", "evidence_id"]),
}


@pytest.fixture(scope="module")
def inputs(spark, rough_source, empty_source) -> dict[str, tuple[SparkSession, str]]:
    """Return the Spark session and source path for each test dataset."""
    distributed_spark = spark.newSession()
    for name, value in DISTRIBUTED_SETTINGS.items():
        distributed_spark.conf.set(name, value)
    return {
        "given": (spark, get_dataset_path("sf0.01")),
        "rough": (distributed_spark, rough_source),
        "empty": (spark, empty_source),
    }


@pytest.mark.side_by_side
@pytest.mark.parametrize("tables", ["given", "rough", "empty"])
@pytest.mark.parametrize("statement", STATEMENTS)
def test_job_matches_reference_sql(inputs, statement, tables):
    spark, source = inputs[tables]
    job, excluded_columns = PARTIAL_STATEMENTS.get(statement, (statement, []))
    assert_same_rows(
        JOBS[job](spark, source).drop(*excluded_columns),
        run_sql(load_library_sql(statement), source),
    )
