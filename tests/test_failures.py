"""Tests for evidence capture, diagnosis and provenance. All secrets and model responses are synthetic."""

import csv
import io
import json
from pathlib import Path
from unittest.mock import patch

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, inline, lit, size, when

from shipshelf.audit.events import estimate_failing_previews
from shipshelf.failures import jobs, rules
from shipshelf.failures.language_model import (
    CallPolicy,
    ChatEndpoint,
    diagnose,
    build_prompts,
)
from shipshelf.sources.tables import read_table
from tests.support.faults import Stopped, stop_after_write
from tests.support.tables import (
    assert_same_rows,
    at,
    make_dataframe,
    records,
    write_source,
)

NO_BACKOFF_POLICY = CallPolicy(tasks=2, attempts=2, pause_seconds=0)


@pytest.fixture
def reported(tmp_path) -> str:
    """Write two level C2 failure reports with identical evidence and return the source path."""
    evidence = [
        {"id": "log", "type": "PodLog", "message": "Traceback, token=fake1"},
        {"id": "event", "type": "KubernetesEvent", "message": "pod evicted"},
    ]
    report = {"detected_at": at(), "level": "c2", "evidence": evidence}
    reports = [report | {"name": name, "preview": name} for name in "ab"]
    return write_source(tmp_path / "reported", failure_reports=reports)


def test_evidence_ids_depend_only_on_redacted_content(spark, tmp_path, rough_source):
    error = {"type": "Error", "correlation_id": "c", "occurred_at": at()}
    events = [
        error | {"event_id": n, "preview": f"pr-{n}", "message": f"token=fake{n}"}
        for n in (1, 2)
    ]
    first, second = records(
        jobs.failure_report_capture(
            spark, write_source(tmp_path, reconcile_events=events)
        )
    )
    assert first[1:] == second[1:]
    items = set(
        records(
            jobs.failure_report_capture(spark, rough_source),
            "evidence_id",
            "type",
            "resource",
            "message",
        )
    )
    assert (
        len(items)
        == len({item[0] for item in items})
        == len({item[1:] for item in items})
    )


def test_output_is_redacted_and_evidence_is_sorted(
    spark, rough_source, folder, spread_out
):
    jobs.failure_report_capture(spark, rough_source, folder.path)
    jobs.log_redaction(spark, rough_source, folder.path)
    for file in Path(folder.path).rglob("*.parquet"):
        assert "fake" not in str(pq.read_table(file).to_pylist())
    files = sorted(Path(folder.path, "captured_evidence").rglob("*.parquet"))
    items = [
        (file.parent, item)
        for file in files
        for item in pq.read_table(file).to_pylist()
    ]
    keys = [
        (bucket, item["report_name"], item["evidence_id"]) for bucket, item in items
    ]
    assert len({key[:2] for key in keys}) == len({key[1] for key in keys})
    assert len(files) > 1
    assert keys == sorted(keys)
    distinct_line_count = (
        read_table(spark, rough_source, "log_lines").distinct().count()
    )
    assert (
        spark.read.parquet((folder / "redacted_lines").path).count()
        == distinct_line_count
    )


def test_capture_at_level_c1_keeps_only_logs(spark, rough_source):
    types = records(
        jobs.failure_report_capture(spark, rough_source, level="c1"), "type"
    )
    assert types and set(types) <= {("PodLog",), ("JobLog",)}


def test_rule_diagnosis_filters_evidence_by_level(spark, reported):
    for level, expected in (
        ("c1", ("application", ["log"])),
        (None, ("infrastructure", ["event"])),
    ):
        assert (
            records(
                jobs.rule_diagnosis(spark, reported, level=level),
                "category",
                "evidence_refs",
            )
            == [expected] * 2
        )
    with pytest.raises(ValueError, match="C9"):
        jobs.rule_diagnosis(spark, reported, level="C9")


def test_rule_diagnosis_matches_for_exploded_and_nested_evidence(spark, source):
    reports = read_table(spark, source, "failure_reports").withColumn(
        "report_name", col("name")
    )
    evidence = reports.select("report_name", inline("evidence")).withColumnRenamed(
        "id", "evidence_id"
    )
    columns = [
        "report_name",
        "category",
        *rules.FINDING_FIELDS,
        *rules.ADVICE_FIELDS,
        "supporting_items",
    ]
    expected = rules.with_diagnosis(reports).withColumn(
        "supporting_items", coalesce(size("support"), lit(0))
    )
    assert_same_rows(
        rules.diagnose_captured(reports, evidence).select(columns),
        expected.select(columns),
    )


def test_last_failure_diagnosis_filters_logs_by_correlation_id(spark, tmp_path):
    error = {"type": "Error", "correlation_id": "now", "occurred_at": at()}
    line = {"preview": "pr-1", "job": "backend", "line_no": 1, "logged_at": at()}
    source = write_source(
        tmp_path,
        reconcile_events=[
            error | {"event_id": n, "preview": f"pr-{n}"} for n in (1, 2)
        ],
        log_lines=[
            line | {"correlation_id": "before", "pod": "a", "line": "evicted"},
            line
            | {"correlation_id": "now", "pod": "b", "line": "deadlock, password=fake1"},
            line | {"correlation_id": "now", "pod": "c", "line": "up"},
        ],
    )
    diagnoses = jobs.last_failure_diagnosis(spark, source)
    assert records(
        diagnoses, "report_name", "category", "items", "supporting_items", "message"
    ) == [
        ("pr-1-failure", "database", 2, 1, "deadlock, password=[REDACTED]"),
        ("pr-2-failure", "unknown", 0, 0, None),
    ]


def test_stored_rule_diagnoses_include_fix_and_debug_command(spark, reported, folder):
    jobs.rule_diagnosis(spark, reported, folder.path)
    diagnosis = (
        spark.read.json((folder / "rule_diagnoses" / "C5").path)
        .filter("report_name = 'a'")
        .first()
    )
    assert diagnosis.suggested_fix
    assert diagnosis.debug_command.endswith(" -n preview-a")


def test_latest_failure_comment_includes_redacted_evidence(spark, tmp_path):
    cited = {"id": "log", "type": "PodLog", "message": "Traceback\ntoken=fake1"}
    reports = [
        {
            "name": "b",
            "preview": "pr-1",
            "detected_at": at(1),
            "evidence": [{"id": "e", "message": "evicted"}],
        },
        {
            "name": "a",
            "preview": "pr-1",
            "detected_at": at(2),
            "evidence": [cited, None, cited, {"id": "other"}],
        },
        {
            "name": "c",
            "preview": "pr-2",
            "detected_at": at(),
            "failed_suite": "contract",
        },
    ]
    comments = jobs.rule_failure_comments(
        spark, write_source(tmp_path, failure_reports=reports)
    )
    first, second = records(
        comments, "report_name", "category", "risk_level", "comment_body"
    )
    assert (first[:3], second[:3]) == (
        ("a", "application", "MEDIUM"),
        ("c", "unknown", "HIGH"),
    )
    assert "|---|---|\n| PodLog | Traceback token=[REDACTED] |\n\n" in first[3]
    assert "**Failed suite:** contract" in second[3]
    assert "|" not in second[3]


def test_triage_filters_by_relevance_and_redaction(spark, rough_source):
    filtered = records(
        jobs.evidence_triage(spark, rough_source, relevance="high", redacted=True)
    )
    assert filtered
    assert filtered == records(
        jobs.evidence_triage(spark, rough_source).filter(
            "relevance = 'high' AND redacted"
        )
    )


def test_scores_are_overwritten_on_rerun(spark, rough_source, folder):
    for _ in range(2):
        summary = jobs.diagnosis_scoring(spark, rough_source, folder.path)
    files = Path(folder.path, "diagnosis_scores").glob("*.csv")
    hits = [
        row["category_hit"]
        for file in files
        for row in csv.DictReader(io.StringIO(file.read_text("utf-8")))
    ]
    assert records(summary.agg(F.sum("diagnoses"), F.sum("category_hits"))) == [
        (len(hits), hits.count("true"))
    ]


def test_provenance_edges_reference_stored_nodes(spark, rough_source, folder):
    edges = jobs.provenance_edges(spark, rough_source, folder.path)
    nodes = records(
        spark.read.parquet((folder / "provenance_nodes").path).dropna(),
        "report_name",
        "node",
    )
    assert len(set(nodes)) == len(nodes)
    assert set(
        records(edges, "report_name", "parent") + records(edges, "report_name", "child")
    ) <= set(nodes)


def test_failing_preview_estimates_are_accurate_at_high_cardinality(spark):
    events = spark.range(200_000).select(
        lit("TestFinished").alias("type"),
        lit("e2e").alias("test_suite"),
        lit("Failed").alias("outcome"),
        (col("id") % 150_000).cast("string").alias("preview"),
        when(col("id") < 100_000, at()).otherwise(at(days=6)).alias("occurred_at"),
    )
    estimates = records(estimate_failing_previews(events))
    assert [n for row in estimates for n in row[2:]] == pytest.approx(
        [100_000, 100_000, 100_000, 150_000], rel=0.05
    )
    assert (
        records(estimate_failing_previews(events.union(events).repartition(3)))
        == estimates
    )


def test_prompts_are_redacted(spark, reported):
    prompts = [
        text
        for (text,) in records(
            build_prompts(read_table(spark, reported, "failure_reports")), "prompt"
        )
    ]
    assert len(prompts) == 4
    assert all("token=[REDACTED]" in text and "fake" not in text for text in prompts)


def test_hallucinated_citations_are_reported_and_dropped_only_in_grounded_mode(
    spark, reported, folder
):
    def stub_model(prompt: str) -> str:
        return 'Here you are:\n```json\n{"category": "Infrastructure", "evidence_refs": ["event", "invented"]}\n```'

    reports = read_table(spark, reported, "failure_reports")
    diagnoses = diagnose(
        reports, stub_model, "fixed", folder, NO_BACKOFF_POLICY
    ).filter("report_name = 'a'")
    assert records(
        diagnoses, "level", "mode", "category", "kept_refs", "unknown_refs"
    ) == [
        (
            "C1",
            "freeform",
            "infrastructure",
            ["event", "invented"],
            ["event", "invented"],
        ),
        ("C1", "grounded", "infrastructure", [], ["event", "invented"]),
        ("C2", "freeform", "infrastructure", ["event", "invented"], ["invented"]),
        ("C2", "grounded", "infrastructure", ["event"], ["invented"]),
    ]


def test_responses_are_cached_and_failed_calls_are_retried_on_rerun(
    spark, reported, tmp_path, folder
):
    call_log = str(tmp_path / "calls")

    def run(reachable_at_c2: bool) -> list[tuple]:
        def stub_model(prompt: str) -> str:
            level = "C2" if "evicted" in prompt else "C1"
            with open(call_log, "a") as log:
                log.write(f"{level}\n")
            if level == "C2" and not reachable_at_c2:
                raise TimeoutError("no answer")
            return "I can't tell." if level == "C1" else "{}"

        result = diagnose(
            read_table(spark, reported, "failure_reports"),
            stub_model,
            "moody",
            folder,
            NO_BACKOFF_POLICY,
        )
        return records(result.select("level", "status").distinct())

    assert run(reachable_at_c2=False) == [("C1", "unreadable"), ("C2", "unanswered")]
    assert (
        run(reachable_at_c2=True)
        == run(reachable_at_c2=True)
        == [("C1", "unreadable"), ("C2", "answered")]
    )
    assert sorted(Path(call_log).read_text().split()) == ["C1"] + ["C2"] * (
        NO_BACKOFF_POLICY.attempts + 1
    )


def test_cached_responses_survive_malformed_response_and_interruption(
    spark, tmp_path, folder
):
    call_log = str(tmp_path / "calls")

    def stub_model(prompt: str) -> str:
        suite = json.loads(prompt.split("\n")[1])["failed_suite"]
        with open(call_log, "a") as log:
            log.write(f"{suite}\n")
        return {}["choices"] if suite == "0" else "{}"

    rows = [{"name": str(n), "level": "C1", "failed_suite": str(n)} for n in range(20)]
    reports = make_dataframe(spark, "failure_reports", rows)
    policy = CallPolicy(attempts=1, pause_seconds=0, calls_per_commit=7)
    with stop_after_write(2, folder), pytest.raises(Stopped):
        diagnose(reports, stub_model, "shaky", folder, policy)
    assert 0 < spark.read.parquet(folder.path).count() < 19
    failed = diagnose(reports, stub_model, "shaky", folder, policy).filter(
        "status != 'answered' AND mode = 'grounded'"
    )
    assert records(failed, "report_name", "status") == [("0", "unanswered")]
    assert sorted(
        int(suite) for suite in Path(call_log).read_text().split() if suite != "0"
    ) == list(range(1, 20))


def test_chat_endpoint_sends_prompt_with_api_key_from_environment(monkeypatch):
    monkeypatch.setenv("MODEL_KEY", "fake-key")
    response = io.BytesIO(b'{"choices": [{"message": {"content": "an answer"}}]}')
    with patch("urllib.request.urlopen", return_value=response) as mock_urlopen:
        assert (
            ChatEndpoint("https://models.invalid/v1/", "small", "MODEL_KEY")(
                "a question"
            )
            == "an answer"
        )
    (request,) = mock_urlopen.call_args.args
    assert request.full_url == "https://models.invalid/v1/chat/completions"
    assert request.get_header("Authorization") == "Bearer fake-key"
    assert json.loads(request.data)["messages"] == [
        {"role": "user", "content": "a question"}
    ]
