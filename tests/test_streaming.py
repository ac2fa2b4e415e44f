"""Tests that final streaming results are unaffected by micro-batch boundaries, late data, duplicates and restarts."""

import os
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from shipshelf.streaming import jobs
from tests.support.faults import stop_after_write
from tests.support.tables import (
    make_arrow_table,
    assert_same_rows,
    at,
    load_library_sql,
    records,
    run_sql,
)

INPUT_TABLE_BY_JOB = {
    jobs.stream_suite_counts: "log_lines",
    jobs.stream_trace_error_rate: "traces",
    jobs.stream_reconcile_sessions: "reconcile_events",
    jobs.stream_suite_pairs: "reconcile_events",
    jobs.stream_event_retention: "reconcile_events",
    jobs.stream_provisioning_timeouts: "preview_updates",
    jobs.stream_order_stock: "write_requests",
}


def append_file(source: Path, table: str, rows: list[dict]) -> None:
    """Append a Parquet file to a source table with a later modification time than its existing files."""
    table_dir = source / f"{table}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    file_index = len(list(table_dir.iterdir()))
    pq.write_table(make_arrow_table(table, rows), table_dir / f"{file_index}.parquet")
    os.utime(table_dir / f"{file_index}.parquet", (file_index + 1, file_index + 1))


@pytest.mark.side_by_side
@pytest.mark.parametrize("job", INPUT_TABLE_BY_JOB)
def test_stream_matches_reference_sql_across_batches_and_restarts(
    spark, rough_rows, tmp_path, folder, job
):
    source = tmp_path / job.__name__
    folder = folder / job.__name__
    table = INPUT_TABLE_BY_JOB[job]
    rows = rough_rows[table]
    if job is jobs.stream_order_stock:
        append_file(source, "products", rough_rows["products"])
    batch_size = len(rows) // 3
    for batch in (rows[:batch_size], rows[batch_size : 2 * batch_size] + rows[:20]):
        append_file(source, table, batch)
        with stop_after_write(1, folder), pytest.raises(
            StreamingQueryException, match="stopped after write"
        ):
            job(spark, str(source), folder.path)
        job(spark, str(source), folder.path)
    # Simulate a crash between a batch's last write and its checkpoint commit, which replays the whole batch.
    for commit_file in Path(folder.path).glob("*/progress/commits/*1*"):
        commit_file.unlink()
    for batch in (rows[2 * batch_size : -3], [], rows[-3:]):
        append_file(source, table, batch)
    result = job(spark, str(source), folder.path, files_per_batch=1)
    assert_same_rows(result, run_sql(load_library_sql(job.__name__), str(source)))


def test_evidence_is_deduplicated_per_preview_regardless_of_lateness(
    spark, tmp_path, folder
):
    for days, preview, message in (
        (0, "pr-1", "first"),
        (90, "pr-1", "again"),
        (-90, "pr-2", "elsewhere"),
    ):
        report = {"name": message, "preview": preview, "detected_at": at(days=days)}
        append_file(
            tmp_path,
            "failure_reports",
            [report | {"evidence": [{"id": "e", "message": message}] * 2}],
        )
        evidence = jobs.stream_evidence_dedup(spark, str(tmp_path), folder.path)
    assert records(evidence, "preview", "message") == [
        ("pr-1", "first"),
        ("pr-2", "elsewhere"),
    ]


def test_late_event_merges_sessions_across_midnight(spark, tmp_path, folder):
    def process_events(*minutes: int) -> list[tuple]:
        events = [
            {
                "event_id": n,
                "preview": "pr-1",
                "type": "Ready",
                "occurred_at": at(n * 60),
            }
            for n in minutes
        ]
        append_file(tmp_path, "reconcile_events", events)
        return records(
            jobs.stream_reconcile_sessions(spark, str(tmp_path), folder.path),
            "started_at",
            "events",
        )

    assert process_events(-200, -60, -30, 30) == [
        (at(-12000), 1),
        (at(-3600), 2),
        (at(1800), 1),
    ]
    assert process_events(0) == [(at(-12000), 1), (at(-3600), 4)]


@pytest.mark.parametrize(
    ("lateness", "counted_days"), [(None, [1, 8, 9, 10]), ("3 days", [8, 9, 10])]
)
def test_late_rows_are_dropped_only_when_lateness_is_configured(
    spark, tmp_path, lateness, counted_days
):
    for day in (9, 10, 8, 1):
        start_us = int(at(days=day).timestamp()) * 10**6
        append_file(
            tmp_path,
            "traces",
            [{"trace_id": str(day), "spans": [{"start_us": start_us}]}],
        )
    rates = jobs.stream_trace_error_rate(
        spark, str(tmp_path), files_per_batch=1, lateness=lateness
    )
    assert records(rates, "window_start", "traces")[9::10] == [
        (at(days=day), 1) for day in counted_days
    ]


def test_late_checks_are_counted_without_state_store_or_reading_other_partitions(
    spark, tmp_path, folder
):
    def process_checks(*days: int) -> list[tuple]:
        line = {"job": "e2e-tests", "line": "PASS a"}
        lines = [
            line | {"pod": f"pod-{day}", "line_no": n, "logged_at": at(n, day)}
            for n, day in enumerate(days)
        ]
        append_file(tmp_path / "source", "log_lines", lines * 2)
        return records(
            jobs.stream_suite_counts(spark, str(tmp_path / "source"), folder.path),
            "window_start",
            "passed",
        )

    assert process_checks(1, 30) == [(at(days=1), 1), (at(days=30), 1)]
    # Corrupt the other day's partition so that any batch reading it fails.
    for file in Path(folder.path).glob("*/seen_checks/day=2026-03-31/*.parquet"):
        file.write_bytes(b"damaged for the test")
    assert process_checks(1, 1) == [(at(days=1), 2), (at(days=30), 1)]
    assert not list(Path(folder.path).glob("*/progress/state"))


def test_late_order_recomputes_subsequent_decisions(spark, tmp_path, folder):
    def process_orders(*orders: tuple[int, int]) -> list[tuple]:
        order = {"route": "POST /api/orders", "product_id": 1}
        requests = [
            order
            | {
                "request_id": day,
                "received_at": at(days=day),
                "body": f'{{"quantity": {quantity}}}',
            }
            for day, quantity in orders
        ]
        append_file(tmp_path, "write_requests", requests)
        return records(jobs.stream_order_stock(spark, str(tmp_path), folder.path))

    append_file(tmp_path, "products", [{"id": 1, "stock": 6}])
    assert process_orders((0, 1), (2, 4), (3, 2)) == [(1, 2, 1, 5, 1)]
    # Fail after the decisions are corrected but before the stock update is published.
    with stop_after_write(3, folder), pytest.raises(
        StreamingQueryException, match="stock.staging"
    ):
        process_orders((1, 3))
    assert process_orders((2, 4)) == [(1, 3, 1, 6, 0)]
    decisions = spark.read.parquet((folder / "order_stock" / "decisions").path)
    assert records(decisions, "request_id", "accepted") == [
        (0, True),
        (1, True),
        (2, False),
        (3, True),
    ]


def test_idle_deployment_times_out_when_other_deployments_advance_event_time(
    spark, tmp_path, folder
):
    def process_update(deployment_id: int, seconds: int, phase: str) -> list[tuple]:
        update = {
            "deployment_id": deployment_id,
            "preview": "pr-1",
            "change_type": "MODIFIED",
            "created_at": at(),
        }
        update |= {
            "resource_version": seconds,
            "observed_at": at(seconds),
            "phase": phase,
        }
        append_file(tmp_path, "preview_updates", [update])
        alerts = jobs.stream_provisioning_timeouts(spark, str(tmp_path), folder.path)
        return records(alerts, "deployment_id", "timed_out_at")

    assert process_update(1, 5, "Provisioning") == []
    assert process_update(2, 900, "Running") == []
    assert process_update(2, 901, "Running") == [(1, at(900))]
    assert process_update(1, 950, "Running") == [(1, at(900))]
    assert process_update(1, 60, "Running") == []


def test_retention_deletes_expired_events_from_data_files(spark, tmp_path, folder):
    for days in (0, 1, 8, 0.5):
        event = {
            "event_id": int(days * 10),
            "preview": "pr-1",
            "type": "Ready",
            "occurred_at": at(days=days),
        }
        append_file(tmp_path / "source", "reconcile_events", [event])
    jobs.stream_event_retention(
        spark, str(tmp_path / "source"), folder.path, files_per_batch=1
    )
    files = Path(folder.path).rglob("*.parquet")
    assert sorted(
        event for file in files for event in pq.read_table(file)["event_id"].to_pylist()
    ) == [10, 80]
