"""Tests for trace file ingestion, search parameters, deep span trees and approximate percentiles."""

import json
import math
import random

from shipshelf.sources.raw_files import read_trace_lists
from shipshelf.traces import browse, jobs, latency
from tests.support.tables import assert_same_rows, make_dataframe, records, write_source


def test_trace_file_summaries_match_table_summaries(
    spark, rough_rows, rough_source, tmp_path
):
    traces = rough_rows["traces"]
    for index, batch in enumerate((traces[:400], traces[300:])):
        (tmp_path / f"{index}.json").write_text(json.dumps({"data": batch}, indent=1))
    assert_same_rows(
        jobs.trace_file_summaries(spark, str(tmp_path)),
        jobs.trace_summaries(spark, rough_source),
    )


def test_reads_trace_files_in_jaeger_format(spark, tmp_path):
    span = {
        "spanID": "b",
        "references": [{"refType": "CHILD_OF", "spanID": "a"}],
        "processID": "p1",
        "operationName": "GET /a",
        "startTime": 5,
        "duration": 1500,
        "tags": [
            {"key": "error", "type": "bool", "value": True},
            {"key": "http.status_code", "type": "int64", "value": 500},
        ],
    }
    trace = {
        "traceID": "t",
        "spans": [span],
        "processes": {"p1": {"serviceName": "api"}},
    }
    (tmp_path / "traces.json").write_text(json.dumps({"data": [trace]}))
    traces_df = read_trace_lists(spark, str(tmp_path))
    assert records(browse.explode_spans(traces_df)) == [
        ("t", 1, "b", "api", "GET /a", 1.5, True, "500", [])
    ]
    assert records(traces_df.select("spans.parent_id")) == [(["a"],)]


def test_span_details_filters_by_trace_id(spark, rough_source):
    spans_df = jobs.trace_span_details(spark, rough_source)
    trace_id = spans_df.first().trace_id
    assert_same_rows(
        jobs.trace_span_details(spark, rough_source, [trace_id, "?"]),
        spans_df.filter(spans_df.trace_id == trace_id),
    )


def test_search_supports_service_limit_lookback_and_tag_filter(spark, tmp_path):
    traces = [
        {
            "trace_id": f"t{start_sec}",
            "spans": [
                {
                    "start_us": start_sec * 10**6,
                    "tags": [{"key": "code", "value": code}],
                }
            ],
            "processes": [{"service": "api"}, {"service": "proxy"}],
        }
        for start_sec, code in ((1, "500"), (2, "500"), (3, "500"), (4, "200"))
    ]
    source = write_source(tmp_path, traces=traces)

    def search_trace_ids(**options) -> list[str]:
        results_df = jobs.trace_error_search(spark, source, "api", **options)
        return [trace_id for _, trace_id in records(results_df, "position", "trace_id")]

    assert search_trace_ids() == []
    assert search_trace_ids(tag_filter={"code": "500"}, lookback_seconds=2) == [
        "t3",
        "t2",
    ]
    assert search_trace_ids(tag_filter={}, limit=1) == ["t4"]


def test_critical_path_has_no_depth_limit(spark):
    depth = 50_000
    spans = [
        {
            "span_id": str(n),
            "parent_id": str(n - 1),
            "start_us": n,
            "duration_us": 2 * (depth - n),
        }
        for n in range(depth)
    ]
    random.Random(1).shuffle(spans)
    path_df = latency.find_critical_paths(
        make_dataframe(spark, "traces", [{"trace_id": "deep", "spans": spans}])
    )
    assert records(path_df, "depth", "span_id", "own_us") == [
        (n, str(n), 2) for n in range(depth)
    ]


def test_percentile_rank_error_is_within_half_percent(spark, rough_rows):
    rng = random.Random(2)
    traces = rough_rows["traces"] + [
        {
            "spans": [
                {"operation": "busy", "duration_us": int(rng.lognormvariate(9, 2))}
                for _ in range(100)
            ]
        }
        for _ in range(700)
    ]
    durations = {}
    for span in (
        span
        for trace in traces
        for span in trace["spans"] or []
        if span and span["duration_us"] is not None
    ):
        durations.setdefault(span["operation"] or "?", []).append(span["duration_us"])
    estimates = records(
        latency.compute_percentiles(
            make_dataframe(spark, "traces", traces).repartition(5)
        )
    )
    assert [row[0] for row in estimates] == sorted(durations)
    for operation, count, *percentiles, max_duration in estimates:
        sorted_durations = sorted(durations[operation])
        assert (count, max_duration) == (len(sorted_durations), sorted_durations[-1])
        for quantile, estimate in zip((0.5, 0.95, 0.99), percentiles):
            min_rank = math.floor((quantile - 0.005) * count)
            max_rank = math.ceil((quantile + 0.005) * count)
            assert estimate in sorted_durations[max(min_rank - 1, 0) : max_rank]
