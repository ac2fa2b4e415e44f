"""Tests for delivery job parameters, alternative input formats and persisted outputs.

All logs, secrets and malformed documents in this module are synthetic test data.
"""

import json
import os
from pathlib import Path

import pytest
from pyspark.sql.functions import col, lit

from shipshelf.audit import jobs as audit
from shipshelf.changes import jobs as changes
from shipshelf.changes.pull_requests import ANALYSIS_HEADING
from shipshelf.failures import jobs as failures
from shipshelf.plans import jobs as plans
from shipshelf.previews import jobs as previews
from shipshelf.previews.state import EnvironmentStateView
from shipshelf.results import jobs as results
from shipshelf.results.runs import extract_runs, explode_results
from shipshelf.sources.raw_files import read_pod_logs
from shipshelf.sources.tables import read_table
from shipshelf.traces import jobs as traces
from tests.support.faults import Stopped, stop_after_write
from tests.support.tables import (
    assert_same_rows,
    at,
    make_dataframe,
    load_library_sql,
    records,
    run_sql,
    settings,
    write_source,
)

INCREMENTAL_JOBS = [
    audit.event_timeline,
    changes.change_context_build,
    changes.pr_diff_analysis,
    changes.pr_info_upsert,
    failures.failure_report_capture,
    failures.log_redaction,
    failures.rule_failure_comments,
    plans.derive_test_plan,
    plans.plan_comments,
    plans.strategy_resolution,
    previews.preview_state_upsert,
    results.suite_log_ingest,
    traces.trace_summaries,
]


@pytest.fixture(scope="module")
def half_source(rough_rows, tmp_path_factory) -> str:
    return write_source(
        tmp_path_factory.mktemp("half"),
        **{name: rows[::2] for name, rows in rough_rows.items()},
    )


@pytest.fixture
def stored(spark, folder):
    return lambda table: spark.read.parquet((folder / table).path)


def make_push(deployment_id: int, **columns) -> dict:
    return {
        "deployment_id": deployment_id,
        "preview": "pr-1",
        "pr_number": 1,
        "pushed_at": at(deployment_id),
        **columns,
    }


@pytest.mark.side_by_side
@pytest.mark.parametrize("job", INCREMENTAL_JOBS)
def test_incremental_load_matches_full_load(
    spark, half_source, rough_source, folder, job
):
    folder = folder / job.__name__
    job(spark, half_source, folder.path)
    assert_same_rows(job(spark, rough_source, folder.path), job(spark, rough_source))


def test_pull_request_upsert_ignores_stale_pushes(spark, tmp_path, folder, stored):
    newer_pushes = [
        make_push(2, pr_json='{"number": 1, "title": "new"}'),
        make_push(3, pr_json='{"number": 1, "title": "cut of'),
    ]
    changes.pr_info_upsert(
        spark, write_source(tmp_path / "newer", pr_pushes=newer_pushes), folder.path
    )
    older_source = write_source(
        tmp_path / "older",
        pr_pushes=[make_push(1, pr_json='{"number": 1, "title": "old"}')],
    )
    assert records(
        changes.pr_info_upsert(spark, older_source, folder.path),
        "deployment_id",
        "title",
    ) == [(2, "new")]
    assert records(stored("pull_request_quarantine"), "deployment_id") == [(3,)]


def test_invalid_pages_before_end_of_listing_are_quarantined(
    spark, tmp_path, folder, stored
):
    pages = [
        '{"message": "busy"}',
        '[{"filename": "a"}]',
        None,
        "[]",
        "[{",
        '[{"filename": "b"}]',
    ]
    listing_df = changes.pr_file_listing(
        spark,
        write_source(tmp_path, pr_pushes=[make_push(1, file_pages=pages)]),
        folder.path,
    )
    assert records(listing_df, "position", "filename") == [(1, "a")]
    assert records(stored("page_quarantine"), "page_no") == [(1,), (3,)]


def test_analysis_comment_uses_latest_push(spark, tmp_path, folder, stored):
    pushes = [
        make_push(1),
        make_push(2, file_pages=['[{"filename": "a.sql"}, {"filename": "b.md"}]']),
    ]
    changes.pr_diff_analysis(
        spark, write_source(tmp_path, pr_pushes=pushes), folder.path
    )
    markdown_table = "| File | Type |\n|---|---|\n| `a.sql` | database-migration |\n| `b.md` | docs |"
    expected_body = (
        f"{ANALYSIS_HEADING}\n\n{markdown_table}\n\n**Impacts:** database-migration"
    )
    assert records(stored("analysis_comments"), "deployment_id", "comment_body") == [
        (2, expected_body)
    ]


def test_change_context_and_plan_persist_files_and_reasons(
    spark, tmp_path, folder, stored
):
    source = write_source(
        tmp_path,
        pr_pushes=[
            make_push(1, numstat="2\t1\tz.py\nstray\n-\t-\ta.md\n", diff_text="abcdef")
        ],
    )
    context_df = changes.change_context_build(spark, source, folder.path, patch_bytes=3)
    assert records(context_df, "diff_patch") == [("abc\n... (diff truncated)\n",)]
    files = stored("change_contexts").first().files
    assert [(file.path, file.type) for file in files] == [
        ("z.py", "backend"),
        ("a.md", "docs"),
    ]
    plans.derive_test_plan(spark, source, folder.path)
    plan = stored("derived_plans").first()
    assert dict(plan.must_run) == {
        "regression": "backend files changed",
        "smoke": "backend files changed",
    }
    assert dict(plan.can_skip)["e2e"] == "no frontend file changed"


def test_numstat_files_are_read_by_deployment(spark, tmp_path):
    (tmp_path / "12.numstat").write_text("-\t-\tlogo.png\ngarbage\n3\t1\ta b.py\n")
    assert records(changes.numstat_file_types(spark, str(tmp_path))) == [
        (12, 1, "logo.png", 0, 0, True, "other"),
        (12, 3, "a b.py", 3, 1, False, "backend"),
    ]


def test_every_rejection_and_fallback_has_a_recorded_reason(
    spark, rough_source, folder, stored
):
    plans.strategy_resolution(spark, rough_source, folder.path)
    decisions_df = stored("strategy_decisions").select(
        "source", col("reason").isNotNull().alias("has_reason")
    )
    assert records(decisions_df.distinct()) == [
        ("Agent", False),
        ("Error", True),
        ("FullSuite", False),
        ("Manual", False),
        ("Rejected", True),
        ("Timeout", True),
    ]


def test_plan_comments_use_latest_plan_per_preview(spark, tmp_path):
    plan = {
        "kind": "TestPlan",
        "created_at": at(5),
        "produced_at": at(6),
        "confidence": 80,
    }
    skips = [
        {"suite": "e2e", "reason": "a|b"},
        None,
        {"suite": "e2e"},
        {"suite": "smoke"},
        {"suite": "contract"},
    ]
    resources = [
        plan | {"name": "old", "preview": "pr-1", "created_at": at(), "confidence": 1},
        plan
        | {
            "name": "a",
            "preview": "pr-1",
            "rationale": "x\ny",
            "can_skip": skips,
            "should_run": skips[3:4],
        },
        plan | {"name": "b", "preview": "pr-2"},
        plan | {"name": "c", "preview": "pr-3", "confidence": None},
        plan
        | {"name": "d", "preview": "pr-4", "confidence": None, "produced_at": None},
    ]
    comments_df = plans.plan_comments(
        spark, write_source(tmp_path, test_resources=resources)
    )
    markdown_table = (
        "| Skipped suite | Reason |\n|---|---|\n| contract |  |\n| e2e | a\\|b |"
    )
    assert [
        body.split("\n\n")[1:]
        for _, body in records(comments_df, "preview", "comment_body")
    ] == [
        ["> x\n> y", "Confidence: **80%**", markdown_table],
        ["Confidence: **80%**", "The plan names no suite to skip."],
        ["All suites run, since the plan was rejected: confidence 0% < threshold 70%."],
        ["The plan has not been made yet."],
    ]


def test_plain_text_log_ingestion_is_idempotent(spark, tmp_path, folder):
    log_path = tmp_path / "logs" / "pr 1" / "contract-tests" / "pod+1.log"
    log_path.parent.mkdir(parents=True)
    log_path.write_text(
        "up\n\n2026-03-01T00:00:05Z FAIL contract: timeout\nFAIL: a — x: y\r\n  PASS  GET /a",
        "utf-8",
    )
    for mtime in (at(), at(), at(days=3)):
        os.utime(log_path, (mtime.timestamp(), mtime.timestamp()))
        checks_df = results.suite_log_file_ingest(
            spark, str(tmp_path / "logs"), folder.path
        )
    assert records(checks_df.drop("logged_at")) == [
        ("pod+1", 3, "pr 1", "contract", "FAIL", None, "timeout"),
        ("pod+1", 4, "pr 1", "contract", "FAIL", "a", "x: y"),
        ("pod+1", 5, "pr 1", "contract", "PASS", "GET /a", None),
    ]
    assert records(checks_df, "line_no", "logged_at")[0] == (3, at(5))


def test_log_line_numbers_are_sequential_across_file_splits(
    spark, tmp_path, spread_out
):
    log_path = tmp_path / "pr-1" / "backend" / "pod.log"
    log_path.parent.mkdir(parents=True)
    log_path.write_text("".join(f"{line_no}\n" for line_no in range(1, 3001)))
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "1000"}):
        lines = records(read_pod_logs(spark, str(tmp_path)), "line_no", "line")
    assert lines == [(line_no, str(line_no)) for line_no in range(1, 3001)]


def test_results_comment_uses_latest_cycle(spark, tmp_path, folder, stored):
    for cycle, line in ((2, "FAIL e2e a"), (1, "PASS e2e a")):
        pod_metadata = {
            "preview": "pr-1",
            "correlation_id": f"c{cycle}",
            "job": "e2e-tests",
            "pod": f"pod-{cycle}",
        }
        log_row = pod_metadata | {"line_no": 1, "logged_at": at(cycle), "line": line}
        source = write_source(tmp_path / str(cycle), log_lines=[log_row])
        results.suite_results_table(spark, source, folder.path)
    ((body,),) = records(stored("results_comments"), "comment_body")
    assert body.startswith(
        "## Test results: Failed\n\n| Suite | Status | Passed | Failed |\n|---|---|---|---|\n"
    )
    assert body.endswith("| regression | Skipped | 0 | 0 |\n| e2e | Failed | 0 | 1 |")


def test_repaired_result_document_is_removed_from_quarantine(
    spark, tmp_path, folder, stored
):
    case = {"operationName": "GET /a", "testStepResults": [{"message": "bad"}]}
    valid_json = json.dumps({"inProgress": False, "testCaseResults": [case]})
    for attempt, (text, expected_count) in enumerate(
        ((valid_json[:-2], 1), (valid_json, 0), (valid_json, 0))
    ):
        run = {
            "name": "run",
            "kind": "TestRun",
            "preview": "pr-1",
            "contract_json": text,
        }
        results.contract_result_summary(
            spark,
            write_source(tmp_path / str(attempt), test_resources=[run]),
            folder.path,
        )
        assert stored("contract_quarantine").count() == expected_count
    assert records(stored("contract_steps"), "operation", "success", "message") == [
        ("GET /a", False, "bad")
    ]


def test_resource_list_load_is_independent_of_batching(
    spark, rough_rows, rough_source, tmp_path, folder, stored
):
    resources = rough_rows["test_resources"]
    for batch_id, chunks in enumerate(
        ([resources[:90], resources[60:120], []], [resources[100:]])
    ):
        (tmp_path / str(batch_id)).mkdir()
        for file_index, items in enumerate(chunks):
            text = json.dumps(
                {"items": items}, indent=1, default=lambda ts: ts.isoformat()
            )
            (tmp_path / str(batch_id) / f"{file_index}.json").write_text(text)
        loaded_df = results.resource_list_load(
            spark, str(tmp_path / str(batch_id)), folder.path
        )
    resources_df = read_table(spark, rough_source, "test_resources")
    assert_same_rows(
        loaded_df, explode_results(extract_runs(resources_df)).drop("commit_sha")
    )
    for table, kind in (("test_plans", "TestPlan"), ("test_runs", "TestRun")):
        assert stored(table).count() == resources_df.filter(col("kind") == kind).count()


def test_resource_list_load_accepts_kubernetes_format_and_ignores_stale_status(
    spark, tmp_path, folder, stored
):
    spec = {
        "previewRef": {"name": "pr-1"},
        "startedAt": "2026-03-01T00:00:05Z",
        "mustRun": [{"suite": "e2e"}],
    }
    for state, seconds in (("Failed", 7), ("Running", None)):
        status = {
            "results": [
                {
                    "suite": "e2e",
                    "name": "a",
                    "status": state,
                    "durationSeconds": seconds,
                }
            ]
        }
        items = [
            {
                "kind": "TestRun",
                "metadata": {"name": "run"},
                "spec": spec,
                "status": status,
            },
            {
                "kind": "TestPlan",
                "metadata": {"name": "plan"},
                "spec": spec,
                "status": {"phase": "Ready"},
            },
        ]
        (tmp_path / state).mkdir()
        (tmp_path / state / "list.json").write_text(json.dumps({"items": items}))
        loaded_df = results.resource_list_load(
            spark, str(tmp_path / state), folder.path
        )
    assert records(loaded_df) == [
        ("run", 1, "pr-1", at(5), "e2e", "a", "Failed", 7, "e2e: a")
    ]
    assert records(stored("test_plans").select("plan_name", "must_run.suite")) == [
        ("plan", ["e2e"])
    ]


def test_timeline_filters_preserve_original_positions(spark, rough_source, folder):
    full_df = audit.event_timeline(spark, rough_source, folder.path)
    filtered_df = audit.event_timeline(
        spark, rough_source, folder.path, "pr-1", "TestFinished", "smoke", "c1"
    )
    assert not filtered_df.isEmpty()
    predicate = "preview = 'pr-1' AND type = 'TestFinished' AND test_suite = 'smoke' AND correlation_id = 'c1'"
    assert_same_rows(filtered_df, full_df.filter(predicate))


def test_purge_recovers_from_interruption_and_is_idempotent(
    spark, rough_source, folder
):
    with stop_after_write(3, folder), pytest.raises(Stopped):
        audit.retention_purge(spark, rough_source, folder.path)
    result_df = audit.retention_purge(spark, rough_source, folder.path)
    assert_same_rows(
        result_df, run_sql(load_library_sql("retention_purge"), rough_source)
    )
    expected_rows = records(result_df.filter("kept > 0").withColumn("purged", lit(0)))
    files_before = set(Path(folder.path).rglob("*.parquet"))
    assert records(audit.archive_purge(spark, folder.path)) == expected_rows
    assert (
        records(audit.retention_purge(spark, rough_source, folder.path))
        == expected_rows
    )
    assert set(Path(folder.path).rglob("*.parquet")) == files_before


def test_interrupted_teardown_resumes_and_removes_only_deleted_preview_rows(
    spark, tmp_path, folder, stored
):
    def make_source(change_type: str) -> str:
        update = {
            "resource_version": 1,
            "deployment_id": 1,
            "preview": "pr-1",
            "change_type": change_type,
        }
        lines = [{"preview": f"pr-{n}", "pod": str(n), "line_no": 1} for n in range(30)]
        tables = {
            "log_lines": lines,
            "failure_reports": [{"name": "r", "preview": "pr-1"}],
        }
        return write_source(
            tmp_path / change_type,
            preview_updates=[update | {"observed_at": at()}],
            **tables,
        )

    previews.preview_teardown_cascade(spark, make_source("ADDED"), folder.path)
    with stop_after_write(1, folder / "preview_records/log_lines"), pytest.raises(
        Stopped
    ):
        previews.preview_teardown_cascade(spark, make_source("DELETED"), folder.path)
    result_df = previews.preview_teardown_cascade(
        spark, make_source("DELETED"), folder.path
    )
    assert records(result_df.filter("rows_kept = 0")) == [("pr-1", at(), 0, 0, 1, 0, 1)]
    assert stored("preview_records/log_lines").count() == 29


def test_preview_report_uses_latest_failed_deployment(spark, tmp_path, folder, stored):
    for version in (1, 3, 2, 3):
        cycle = {"preview": "pr-1", "correlation_id": str(version)}
        update = cycle | {"resource_version": version, "deployment_id": version}
        update |= {"observed_at": at(version), "phase": "Failed"}
        error = cycle | {
            "event_id": version,
            "type": "Error",
            "message": f"{version}: secret=fake",
        }
        source = write_source(
            tmp_path / str(version), preview_updates=[update], reconcile_events=[error]
        )
        failures.failed_deployment_diagnostics(spark, source, folder.path)
    report_df = stored("deployment_reports").select(
        "report_name", "deployment_id", "evidence.message"
    )
    assert records(report_df) == [("pr-1-failure", 3, ["3: secret=[REDACTED]"])]
    command_rows = records(stored("deployment_diagnostics"), "debug_commands")
    assert [commands[0] for (commands,) in command_rows] == [
        "kubectl get pods -n preview-pr-1"
    ] * 3


def test_span_evidence_is_deduplicated_and_redacted(spark, tmp_path, folder, stored):
    span = {"span_id": "s", "operation": "GET /?token=fake"}
    span |= {"start_us": int(at().timestamp()) * 10**6, "duration_us": 10**6}
    trace = {
        "trace_id": "t",
        "spans": [span],
        "processes": [{"tags": [{"key": "preview.name", "value": "pr-1"}]}],
    }
    error = {
        "event_id": 1,
        "preview": "pr-1",
        "type": "Error",
        "correlation_id": "c",
        "occurred_at": at(7200),
    }
    source = write_source(tmp_path, traces=[trace], reconcile_events=[error])
    for _ in range(2):
        failures.trace_evidence_capture(
            spark, source, folder.path, lookback_seconds=7200, slow_seconds=1
        )
    assert records(
        stored("captured_spans"), "type", "relevance", "redacted", "message"
    ) == [
        ("TraceSpan", "high", True, "slow span GET /?token=[REDACTED] took 1000000 us")
    ]


def test_late_update_does_not_restore_deleted_environment(spark, folder):
    def make_update(version: int, change_type: str):
        row = {
            "resource_version": version,
            "deployment_id": 1,
            "observed_at": at(version),
            "change_type": change_type,
        }
        return make_dataframe(spark, "preview_updates", [row])

    environments = EnvironmentStateView(folder)
    environments.merge(make_update(1, "ADDED"))
    assert records(environments.read(), "resource_version") == [(1,)]
    environments.merge(make_update(3, "DELETED"))
    environments.merge(make_update(2, "MODIFIED"))
    assert environments.read().isEmpty()


def test_rerun_does_not_duplicate_outbox_notifications(
    spark, rough_source, folder, stored
):
    for _ in range(2):
        notifications_df = previews.deployment_notifications(
            spark, rough_source, folder.path
        )
    assert_same_rows(
        stored("notification_outbox").select(notifications_df.columns), notifications_df
    )


def test_late_updates_do_not_duplicate_outbox_notifications(
    spark, tmp_path, folder, stored
):
    phases = {1: "Pending", 2: "Running", 3: "Running", 4: "Running", 5: "Failed"}
    for batch_id, versions in enumerate([(1, 3), (1, 2, 3), (4, 5), (1, 2, 3, 4, 5)]):
        updates = [
            {
                "resource_version": n,
                "deployment_id": 1,
                "observed_at": at(n),
                "phase": phases[n],
            }
            for n in versions
        ]
        source = write_source(tmp_path / str(batch_id), preview_updates=updates)
        previews.deployment_notifications(spark, source, folder.path)
    outbox_rows = records(
        stored("notification_outbox"), "position", "resource_version", "phase"
    )
    assert outbox_rows == [(1, 1, "Pending"), (2, 3, "Running"), (3, 5, "Failed")]


def test_admission_applies_defaults_and_partitions_specs_by_outcome(
    spark, tmp_path, folder, stored
):
    specs = [{"resource_tier": "large"}, {"ttl": "2d", "replicas": 9}]
    updates = [
        {"resource_version": n, "deployment_id": n, "observed_at": at(), "spec": spec}
        for n, spec in enumerate(specs)
    ]
    previews.preview_admission(
        spark, write_source(tmp_path, preview_updates=updates), folder.path
    )
    admitted_df = stored("preview_specs/admitted=true").select("spec.*")
    assert records(admitted_df, "ttl", "replicas", "requires_approval") == [
        ("48h", 1, True)
    ]
    assert records(stored("preview_specs/admitted=false"), "errors") == [
        ("ttl,replicas",)
    ]
