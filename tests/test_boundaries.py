"""Test each job's boundary values and tie-breaking against hand-computed results. All secrets here are fake."""

import json
from collections.abc import Callable
from datetime import date
from decimal import Decimal

import pytest

from shipshelf.catalog.requests import (
    CREATE_CATEGORY,
    CREATE_PRODUCT,
    CREATE_REVIEW,
    DELETE_PRODUCT,
)
from shipshelf.cli import discover_jobs
from tests.support.tables import at, records, write_source

JOBS = discover_jobs()
# Maps each job name to a function returning its input tables, the columns to compare, and the expected rows.
CASES: dict[str, Callable[[], tuple[dict, str, list[tuple]]]] = {}


def case(function):
    CASES[function.__name__] = function
    return function


def plan(name: str, **columns) -> dict:
    return {
        "name": name,
        "kind": "TestPlan",
        "preview": name,
        "created_at": at(100),
        "produced_at": at(),
        **columns,
    }


def run(name: str, *statuses: str, **columns) -> dict:
    results = [{"suite": "e2e", "name": "t", "status": status} for status in statuses]
    return {
        "name": name,
        "kind": "TestRun",
        "preview": "pr",
        "created_at": at(),
        "results": results,
        **columns,
    }


def event(
    number: int, seconds: float, outcome: str | None = "Succeeded", **columns
) -> dict:
    defaults = {
        "preview": "pr",
        "type": "TestFinished",
        "test_suite": "e2e",
        "outcome": outcome,
    }
    return {"event_id": number, "occurred_at": at(seconds), **defaults, **columns}


def update(
    deployment: int,
    seconds: float,
    phase: str | None,
    change_type: str = "MODIFIED",
    **columns,
) -> dict:
    keys = {
        "deployment_id": deployment,
        "resource_version": deployment * 10**7 + int(seconds * 10),
        "preview": "pr",
    }
    return {
        **keys,
        "created_at": at(),
        "observed_at": at(seconds),
        "phase": phase,
        "change_type": change_type,
        **columns,
    }


def line(
    pod: str, number: int, text: str | None, seconds: float = 0, **columns
) -> dict:
    keys = {"preview": "pr", "job": "e2e-tests", "pod": pod, "line_no": number}
    return {**keys, "logged_at": at(seconds), "line": text, **columns}


def span(name: str, seconds: int = 0, duration_us: int | None = 1, **fields) -> dict:
    return {
        "span_id": name,
        "start_us": int(at(seconds).timestamp()) * 10**6,
        "duration_us": duration_us,
        **fields,
    }


def make_trace(name: str, *spans: dict) -> dict:
    tags = [{"key": "preview.name", "value": "pr"}]
    processes = [
        {"process_id": service, "service": service, "tags": tags}
        for service in ("web", "db")
    ]
    return {"trace_id": name, "spans": list(spans), "processes": processes}


def request(
    number: int, route: str, body: object, product_id: int | None = None
) -> dict:
    fields = {"route": route, "product_id": product_id, "body": json.dumps(body)}
    return {"request_id": number, "received_at": at(number), **fields}


def make_report(name: str, *evidence: dict, **columns) -> dict:
    return {
        "name": name,
        "preview": "pr",
        "detected_at": at(),
        "evidence": list(evidence),
        **columns,
    }


def suites(*names: str) -> list[dict]:
    return [{"suite": name} for name in names]


@case
def plan_validation():
    plans = [
        plan("a", confidence=69),
        plan(
            "b",
            confidence=70,
            must_run=suites("smoke"),
            should_run=suites("e2e"),
            can_skip=suites("e2e"),
        ),
        plan(
            "c",
            confidence=5,
            must_run=suites("smoke", "e2e"),
            can_skip=suites("smoke", "E2E"),
        ),
        plan("d", confidence=99, produced_at=None, must_run=suites("smoke")),
    ]
    all_suites = "contract,e2e,migration,regression,smoke"
    expected = [
        ("a", "Rejected", "confidence 69% < threshold 70%", "", all_suites),
        ("b", "Accepted", None, "", "e2e,smoke"),
        ("c", "Rejected", "conflict", "smoke", all_suites),
        ("d", "Pending", None, "", ""),
    ]
    return (
        {"test_resources": plans},
        "plan_name verdict reason conflicts selected",
        expected,
    )


@case
def current_plans():
    plans = [
        plan("a1", preview="a", commit_sha="old"),
        plan("a2", preview="a", commit_sha="new", expires_at=at(50)),
        plan("b", expires_at=at(49)),
        plan("c", commit_sha="old", produced_at=None),
        plan("d", commit_sha="old", produced_at=None),
    ]
    heads = [("a", "old"), ("a", "new"), ("c", "new")]
    pushes = [
        {
            "deployment_id": number,
            "preview": preview,
            "head_sha": commit,
            "pushed_at": at(50),
        }
        for number, (preview, commit) in enumerate(heads)
    ]
    expected = [
        ("a2", 1, "Current"),
        ("b", 0, "Expired"),
        ("c", 0, "Stale"),
        ("d", 0, "Pending"),
    ]
    return (
        {"test_resources": plans, "pr_pushes": pushes},
        "plan_name older_plans state",
        expected,
    )


@case
def run_outcomes():
    tied = [
        {"name": name, "status": "Skipped", "duration_seconds": seconds}
        for name, seconds in zip("xyz", (7, 7, 6))
    ]
    runs = [
        run("a"),
        run("b", "Pending", "Failed"),
        run("c", results=tied),
        run("d", "Failed", "Skipped"),
    ]
    expected = [
        ("a", "Pending", 0, 0, 0, None),
        ("b", "Running", 0, 1, 1, None),
        ("c", "Succeeded", 0, 0, 0, "y"),
        ("d", "Failed", 0, 1, 0, None),
        ("e", "PartiallyFailed", 1, 1, 0, None),
    ]
    tables = {"test_resources": [*runs, run("e", "Failed", "Succeeded")]}
    return tables, "run_name phase passed failed unfinished slowest_name", expected


@case
def flaky_tests():
    histories = {"steady": "SSS", "broken": "FFF", "flaky": "SFS", "mended": "FFS"}
    statuses = {"S": "Succeeded", "F": "Failed"}

    def make_results(index: int) -> list[dict]:
        return [
            {"suite": "e2e", "name": name, "status": statuses[codes[index]]}
            for name, codes in histories.items()
        ]

    runs = [
        run(str(index), commit_sha=commit, results=make_results(index))
        for index, commit in enumerate("aab")
    ]
    expected = [
        ("broken", 3, 0, 0, "always_fails"),
        ("flaky", 1, 1, 2, "flaky"),
        ("mended", 2, 0, 1, "commit_dependent"),
        ("steady", 0, 0, 0, "stable"),
    ]
    return {"test_resources": runs}, "name failed mixed_commits flips verdict", expected


@case
def phase_durations():
    initial = [
        update(1, 0, None),
        update(1, 0.6, "Pending"),
        update(1, 1.2, "Running"),
        update(1, 5, "Pending"),
    ]
    updates = [
        *initial,
        initial[2],
        update(1, 5.9, "Terminating", "DELETED"),
        update(2, 2, "Running"),
    ]
    expected = [
        (1, "Pending", 2, 2),
        (1, "Running", 3, 1),
        (1, "Terminating", 0, 1),
        (2, "Running", 3, 1),
    ]
    return {"preview_updates": updates}, "deployment_id phase seconds entries", expected


@case
def tier_capacity_peaks():
    updates = [
        update(1, 0, "Provisioning", spec={"resource_tier": "large"}),
        update(1, 60, None, "DELETED"),
        update(2, 60, "Provisioning", spec={"resource_tier": "small", "replicas": 2}),
        update(3, 61, "Provisioning", spec={}),
        update(3, 86_400, None, "DELETED"),
        update(4, 90_000, "Provisioning", spec={"resource_tier": "small"}),
    ]
    expected = [
        (date(2026, 3, 1), 3, 2, 2000, 2048),
        (date(2026, 3, 2), 1, 2, 750, 768),
    ]
    return (
        {"preview_updates": updates},
        "day started peak_deployments peak_millicores peak_mib",
        expected,
    )


@case
def slow_span_timeouts():
    lines = [
        line("p", n, "Timed out", seconds)
        for n, seconds in enumerate([-0.000001, 0, 35, 35.000001])
    ]
    tables = {
        "traces": [make_trace("t", span("a", 0, 4_999_999), span("b", 0, 5_000_000))],
        "log_lines": lines * 2,
    }
    return tables, "position timeout_lines first_logged_at", [(2, 2, at(0))]


@case
def path_failure_history():
    patterns = ["src/", "src/", "Src/", "", "docs/"]
    outcomes = {8: None, 9: "Succeeded", 10: "Failed"}
    events = [
        event(seconds, seconds, outcome, file_patterns=patterns)
        for seconds, outcome in outcomes.items()
    ]
    numstat = "1\t0\tsrc/a.py\n-\t-\tsrc/b.png\n1\t0\tsrc/a.py\n1\t0\tmy/docs/c.md"
    pushes = [
        {"deployment_id": seconds, "pushed_at": at(seconds), "numstat": numstat}
        for seconds in (8, 10)
    ]
    columns = "deployment_id pattern matching_paths earlier_runs earlier_failures last_failure_at"
    return (
        {"reconcile_events": events * 2, "pr_pushes": pushes},
        columns,
        [(10, "src/", 2, 2, 1, at(8))],
    )


@case
def plan_confidence_adjustment():
    # The event at 89s is the 11th most recent and the one at 100s misses the cutoff, so neither counts.
    failure_times = {"three": {89, 90, 91, 92, 100}, "four": {90, 91, 92, 99}}
    events = [
        event(
            len(name) * 1000 + seconds,
            seconds,
            None if seconds in failed_seconds else "Succeeded",
            preview=name,
        )
        for name, failed_seconds in failure_times.items()
        for seconds in range(89, 101)
    ]
    plans = [
        plan("three", confidence=70),
        plan("four", confidence=79),
        plan("low", preview="four", confidence=4),
    ]
    expected = [("four", 1, 69, False), ("low", 1, 0, False), ("three", 0, 70, True)]
    columns = "plan_name flaky_suites adjusted_confidence meets_threshold"
    return {"reconcile_events": events, "test_resources": plans}, columns, expected


@case
def suite_totals_crosscheck():
    logs = {
        "a": [
            "PASS x",
            "  FAIL: y",
            "PASSED z",
            "Results: 9 passed, 9 failed",
            "1/2 request(s) passed",
        ],
        "b": ["PASS x", "1 passed, 1 failed"],
        "c": ["PASS x", "Results: 1 passed, 0 failed in 3s"],
    }
    lines = [
        line(pod, number, text)
        for pod, texts in logs.items()
        for number, text in enumerate(texts)
    ]
    expected = [
        ("a", 1, 1, 1, "match"),
        ("b", 1, 0, 1, "mismatch"),
        ("c", 1, 0, None, "no_totals"),
    ]
    return (
        {"log_lines": lines * 2},
        "pod passed failed reported_failed verdict",
        expected,
    )


@case
def plan_pattern_confidence():
    # Preview a fails, then b, c, b and d pass: a stays among the last three previews until d has finished.
    events = [
        event(
            seconds,
            seconds,
            "Failed" if name == "a" else "Succeeded",
            preview=name,
            file_patterns=["src/"],
        )
        for seconds, name in enumerate("abcbd", 1)
    ]
    events += [
        event(
            9,
            0,
            type="Ready",
            correlation_id="src",
            file_patterns=["src/", "src/", None],
        ),
        event(
            10, 0, type="Ready", correlation_id="both", file_patterns=["src/", "new/"]
        ),
    ]
    specs = [
        ("a", 1, "src", 70),
        ("b", 5, "src", 79),
        ("c", 6, "src", 65),
        ("d", 6, "src", 98),
        ("e", 6, "both", 65),
    ]
    plans = [
        plan(name, created_at=at(s), correlation_id=cycle, confidence=score)
        for name, s, cycle, score in specs
    ]
    expected = [
        ("a", 1, 0, 0, 70, True),
        ("b", 1, 1, 0, 69, False),
        ("c", 1, 0, 1, 70, True),
        ("d", 1, 0, 1, 100, True),
        ("e", 2, 0, 1, 65, False),
        ("f", 0, 0, 0, 65, False),
    ]
    columns = "plan_name patterns failing_patterns stable_patterns adjusted_confidence meets_threshold"
    return (
        {
            "reconcile_events": events * 2,
            "test_resources": [*plans, plan("f", confidence=65)],
        },
        columns,
        expected,
    )


@case
def suite_breakage_episodes():
    history = [
        ["Failed"],
        ["Succeeded"],
        ["Succeeded", "Failed"],
        ["Skipped"],
        ["Failed"],
        ["Succeeded"],
        ["Failed"],
    ]
    runs = [
        run(f"r{n}", *statuses, commit_sha=f"c{n}", created_at=at(n * 1.5))
        for n, statuses in enumerate(history)
    ]
    expected = [
        ("r0", 1, None, "c1", 1),
        ("r2", 2, "c1", "c5", 4),
        ("r6", 1, "c5", None, None),
    ]
    return (
        {"test_resources": runs},
        "broken_run red_runs last_good_commit fixed_commit repair_seconds",
        expected,
    )


@case
def service_call_graph():
    def make_child(
        name: str, duration_us: int | None, error: str = "True", process_id: str = "db"
    ) -> dict:
        tags = [{"key": "error", "value": error}]
        return span(
            name, 0, duration_us, parent_id="root", process_id=process_id, tags=tags
        )

    root = span("root", process_id="web")
    traces = [
        make_trace(
            "1",
            make_child("a", 5, "true"),
            make_child("a", 99),
            make_child("b", 2),
            make_child("c", 99, process_id="web"),
            root,
        ),
        make_trace(
            "2",
            root,
            make_child("a", None),
            make_child("b", None, process_id="unknown"),
        ),
        make_trace("3", make_child("a", 99)),
    ]
    expected = [("web", "?", 1, 0, 1, None, None), ("web", "db", 3, 1, 2, 7, 5)]
    return (
        {"traces": traces},
        "caller callee calls failed_calls traces total_us max_us",
        expected,
    )


@case
def trace_evidence_capture():
    spans = [
        span("early", -1, 9_000_000),
        span("slow", 0, 5_000_000, parent_id="early"),
        span("nearly", 0, 4_999_999, parent_id="early"),
        span("nearly", 0, 6_000_000, parent_id="early"),
        span("raised", 9, parent_id="early", tags=[{"key": "error", "value": "true"}]),
        span("last", 3600, parent_id="early"),
        span("late", 3601, parent_id="last"),
    ]
    errors = [
        event(1, 3600, type="Error", correlation_id="c"),
        event(2, 9000, type="Error"),
    ]
    expected = [("last", "critical_path"), ("raised", "exception"), ("slow", "slow")]
    return (
        {"reconcile_events": errors, "traces": [make_trace("t", *spans)]},
        "span_id reason",
        expected,
    )


@case
def last_failure_diagnosis():
    tables = {
        "reconcile_events": [event(1, 60, type="Error", correlation_id="c")],
        "log_lines": [
            line("p", 1, "upstream timeout", job="backend", correlation_id="c")
        ],
        "traces": [make_trace("t", span("a", 0, 6_000_000))],
    }
    return tables, "category supporting_items", [("observability", 2)]


@case
def failed_deployment_diagnostics():
    updates = [
        *(update(1, 0, "Provisioning"), update(1, 900, "Running")),
        *(update(2, 0, "Provisioning", correlation_id="c"), update(2, 901, "Failed")),
        update(3, 5, "Provisioning"),
        update(4, 5, "Provisioning", "DELETED"),
        update(5, 5, "Failed"),
    ]
    lines = [
        line("app", n, str(n), job="backend", correlation_id="c") for n in range(31)
    ]
    lines += [
        line("db", n, text, job="db-migrate", correlation_id="c")
        for n, text in enumerate(["token=fake1", None])
    ]
    errors = [
        event(n, -n, type="Error", correlation_id="c", message=f"error {n}")
        for n in (1, 2)
    ]
    expected = [
        (
            2,
            "ProvisioningTimeout",
            [str(n) for n in range(1, 31)],
            ["token=[REDACTED]"],
            ["error 2", "error 1"],
        ),
        (3, "ProvisioningTimeout", [], [], []),
        (5, "Failed", [], [], []),
    ]
    tables = {
        "preview_updates": updates,
        "log_lines": lines * 2,
        "reconcile_events": errors,
    }
    return tables, "deployment_id reason pod_logs migration_logs errors", expected


@case
def preview_teardown_cascade():
    updates = [
        *(
            update(1, 9, None, "DELETED", preview="gone"),
            update(1, 0, None, preview="gone"),
        ),
        *(
            update(2, 9, None, "DELETED", preview="half"),
            update(3, 0, None, preview="half"),
        ),
    ]
    tables = {
        "preview_updates": updates,
        "log_lines": [
            line(name, 1, "x", preview=name)
            for name in ("gone", "gone", "half", "unseen")
        ],
        "failure_reports": [{"name": "r", "preview": "gone"}],
    }
    expected = [
        ("gone", at(9), 1, 0, 1),
        ("half", None, 0, 1, 0),
        ("unseen", None, 0, 1, 0),
    ]
    return tables, "preview deleted_at lines_removed rows_kept reports_kept", expected


@case
def response_contract_check():
    product = {
        "id": 1,
        "name": "p",
        "price": Decimal(0),
        "stock": 1,
        "discount_pct": Decimal(100),
        "created_at": at(),
    }
    tables = {
        "categories": [{"id": 1, "name": "é" * 100, "slug": "s" * 101}],
        "products": [
            product,
            product
            | {"id": 0, "name": "", "stock": 0, "discount_pct": Decimal("100.01")},
        ],
        "reviews": [
            {"id": n, "product_id": n, "author": "", "rating": 5} for n in (1, 9)
        ],
        "shop_orders": [
            {"id": n + 1, "quantity": n, "status": "any", "created_at": at()}
            for n in (0, 1)
        ],
    }
    expected = [
        ("Category", 1, "slug:max"),
        ("DiscountedProduct", 1, ""),
        ("Order", 1, "quantity:min"),
        ("Order", 2, ""),
        ("Product", 0, "discount_pct:max,id:min,name:min"),
        ("Product", 1, ""),
        ("Review", 1, "created_at:type"),
    ]
    return tables, "schema_name id violations", expected


@case
def category_product_counts():
    categories = [
        {"id": n, "name": name, "slug": str(n)}
        for n, name in enumerate(["a", "Z", "a"], 1)
    ]
    products = [
        {"id": n, "category_id": category, "stock": 0}
        for n, category in enumerate([3, 3, 9, None])
    ]
    expected = [(1, 0, 2), (2, 0, 1), (3, 2, 3)]
    return (
        {"categories": categories, "products": products},
        "id product_count position",
        expected,
    )


@case
def discounted_products():
    specs = [
        (1, "5"),
        (1, "100"),
        (1, "0"),
        (1, "5"),
        (0, "5"),
        (1, "-0.01"),
        (1, None),
    ]
    products = [
        {
            "id": n,
            "name": "p",
            "price": Decimal("10.10"),
            "stock": stock,
            "discount_pct": pct and Decimal(pct),
        }
        for n, (stock, pct) in enumerate(specs)
    ]
    sale_price = Decimal("9.60")
    list_price = Decimal("10.10")
    expected = [
        (0, 2, sale_price, sale_price),
        (1, 1, Decimal(0), list_price),
        (2, 4, list_price, list_price),
        (3, 3, sale_price, sale_price),
    ]
    return (
        {"products": products},
        "id position discounted_price published_price",
        expected,
    )


@case
def category_intake():
    payloads = [
        (" ", "new"),
        ("a", " new\u00a0"),
        ("a", "new"),
        ("a", "old"),
        ("a", "OLD"),
    ]
    requests = [
        request(n, CREATE_CATEGORY, {"name": name, "slug": slug})
        for n, (name, slug) in enumerate(payloads)
    ]
    tables = {
        "write_requests": requests * 2,
        "categories": [{"id": 7, "name": "a", "slug": "old"}],
    }
    expected = [
        (0, 400, None),
        (1, 201, 8),
        (2, 500, None),
        (3, 500, None),
        (4, 201, 9),
    ]
    return tables, "request_id status new_id", expected


@case
def review_intake():
    reviews = [
        (0.9, 1),
        ("1", 1),
        (5.9, 1),
        (6, 1),
        (None, 1),
        (6, 9),
        (3, 9),
        (3, None),
    ]
    requests = [
        request(n, CREATE_REVIEW, {"rating": rating}, product)
        for n, (rating, product) in enumerate(reviews)
    ]
    responses = [
        (400, 0),
        (201, 1),
        (201, 5),
        (400, 6),
        (500, None),
        (400, 6),
        (404, 3),
        (404, 3),
    ]
    tables = {"write_requests": requests, "products": [{"id": 1, "stock": 0}]}
    return (
        tables,
        "request_id status rating",
        [(n, *response) for n, response in enumerate(responses)],
    )


@case
def skipped_suite_savings():
    results = [
        {"suite": "e2e", "status": status, "duration_seconds": 30}
        for status in ("Failed", "Failed", "Skipped")
    ]
    resources = [
        plan(
            "sure",
            confidence=70,
            can_skip=suites("e2e", "e2e", "smoke", "contract"),
            should_run=suites("contract"),
        ),
        plan("unsure", confidence=69, can_skip=suites("e2e")),
        plan(
            "torn",
            confidence=99,
            can_skip=suites("e2e", "smoke"),
            must_run=suites("smoke"),
        ),
        run("timed", results=results),
        run("untimed", "Succeeded"),
    ]
    expected = [("sure", "e2e", 1, 30.0), ("sure", "smoke", 1, None)]
    return {"test_resources": resources}, "preview suite skips saved_seconds", expected


@case
def pattern_recent_failures():
    histories = {"three/": "a- b+ c+ d+", "two/": "a- a+ b+", "failing/": "a+ b- c+ d+"}
    events = [
        event(
            10 * index + n,
            0,
            "Succeeded" if sign == "+" else None,
            preview=preview,
            file_patterns=[pattern] * 2,
        )
        for index, (pattern, history) in enumerate(histories.items())
        for n, (preview, sign) in enumerate(history.split())
    ]
    expected = [("failing/", 3, 1, -10), ("three/", 3, 0, 5), ("two/", 2, 0, 0)]
    return (
        {"reconcile_events": events},
        "pattern recent_previews failed_previews confidence_delta",
        expected,
    )


@case
def status_mismatch_tally():
    matched = [
        "FAIL: expected 200 got 500, expected 201 got 404",
        "\t FAIL x expected 200 got 500",
    ]
    unmatched = [
        "FAILED expected 200 got 500",
        "FAIL Expected 200 got 500",
        "FAIL expected 200 got 5000",
        None,
    ]
    lines = [line("a", n, text, n) for n, text in enumerate(matched + unmatched, 1)]
    tables = {"log_lines": [*lines, lines[0], line("b", 1, matched[0], job="backend")]}
    return (
        tables,
        "suite expected actual failures last_seen_at",
        [("e2e", 200, 500, 2, at(2))],
    )


@case
def job_log_tails():
    lines = [
        *(line("long", n, str(n)) for n in range(101, 0, -1)),
        line("gaps", 5, " x "),
        line("gaps", 2, None),
    ]
    expected = [
        ("gaps", 2, 2, 2, "\n x "),
        ("long", 101, 0, 2, "\n".join(map(str, range(2, 102)))),
    ]
    return (
        {"log_lines": lines * 2},
        "pod line_count missing_lines first_line_no tail",
        expected,
    )


@case
def failed_tests_tally():
    runs = [
        run("a", "Failed", "Failed"),
        run("b", "Failed", created_at=at(1)),
        run("c", "failed", created_at=at(2)),
    ]
    runs.append(run("d", results=[{"status": "Failed"}]))
    expected = [(": ", 1, 1, 1, at()), ("e2e: t", 3, 2, 1, at(1))]
    return (
        {"test_resources": runs},
        "label failures runs previews last_failed_at",
        expected,
    )


@case
def suite_pass_rates():
    runs = [
        run("a", "Succeeded", "Skipped"),
        run("b", "Running", "succeeded"),
        run("c"),
    ]
    expected = [
        ("all", None, 4, 25.0),
        ("run", "a", 2, 50.0),
        ("run", "b", 2, 0.0),
        ("suite", None, 4, 25.0),
    ]
    return {"test_resources": runs}, "scope run_name total pass_rate", expected


@case
def suite_flakiness():
    # The oldest of each preview's 21 events falls outside the lookback window.
    events = [
        event(
            100 * failures + n,
            0,
            None if n <= failures else "Succeeded",
            preview=f"pr{failures}",
        )
        | ({"type": "Ready"} if n > 10 else {})
        for failures in (3, 4)
        for n in range(21)
    ]
    return (
        {"reconcile_events": events * 2},
        "preview passed failed flaky",
        [("pr3", 7, 3, False), ("pr4", 6, 4, True)],
    )


@case
def preview_error_counts():
    errors = [
        (9, 0, None, "a"),
        (1, 5, "Unknown", "a"),
        (2, 5, None, None),
        (3, 0, "unknown", None),
    ]
    events = [
        event(n, seconds, outcome, type="Error", correlation_id=cycle)
        for n, seconds, outcome, cycle in errors
    ]
    tables = {"reconcile_events": [*events, events[0], event(4, 9, None)]}
    return (
        tables,
        "outcome errors cycles last_event_id",
        [("Unknown", 3, 1, 2), ("unknown", 1, 0, 3)],
    )


@case
def suite_durations():
    timeline = [
        ("Finished", 0),
        ("Started", 0),
        ("Started", 5),
        ("Finished", 8),
        ("Finished", 9),
        ("Started", 9),
    ]
    events = [
        event(n, seconds, type=f"Test{kind}", correlation_id="a")
        for n, (kind, seconds) in enumerate(timeline)
    ]
    tables = {
        "reconcile_events": [*events, events[2], event(9, 10, correlation_id="b")]
    }
    return tables, "start_event_id duration_seconds", [(1, None), (2, 3), (5, None)]


@case
def cycle_correlation():
    cycle_key = {"correlation_id": "a"}
    tables = {
        "test_resources": [
            plan("p", **cycle_key),
            plan("q", **cycle_key),
            run("r", "Failed", "Failed", **cycle_key),
            run("s"),
        ],
        "reconcile_events": [
            event(1, 1, type="Error", **cycle_key),
            event(2, 2, **cycle_key),
        ]
        * 2,
        "failure_reports": [
            make_report("x", **cycle_key),
            make_report("y", correlation_id="b"),
        ],
    }
    expected = [("a", 2, 1, 2, 2, 1, 1, at(100)), ("b", 0, 0, 0, 0, 0, 1, at())]
    return (
        tables,
        "correlation_id plans runs failed_tests events errors reports last_at",
        expected,
    )


@case
def preview_expiry():
    updates = [
        update(1, 0, "Provisioning", spec={"ttl": "15m"}),
        update(2, -1, "Provisioning", spec={"ttl": "15m"}, created_at=at(-1)),
        update(3, 0, "Provisioning", spec={"ttl": "2d"}),
        update(4, 0.5, "Provisioning"),
        update(5, 900, "Terminating", "DELETED"),
    ]
    expected = [
        (1, False, 0, False),
        (2, True, 0, True),
        (3, False, None, False),
        (4, False, 48 * 3600 - 900, False),
    ]
    return (
        {"preview_updates": updates},
        "deployment_id expired remaining_seconds stuck",
        expected,
    )


@case
def trace_service_directory():
    spans = [span("a", 1, process_id="web")] * 2 + [
        span("b", 0, process_id="gone"),
        span("c", 0),
    ]
    expected = [("db", 2, 0, None), ("web", 2, 2, spans[0]["start_us"])]
    return (
        {"traces": [make_trace("x", *spans), make_trace("y")]},
        "service traces spans first_start_us",
        expected,
    )


@case
def evidence_by_level():
    items = [
        {"id": kind, "type": kind}
        for kind in ("PodLog", "PodLog", "KubernetesEvent", "TestResult", "Metric")
    ]
    reports = [
        make_report(name, *items, level=level)
        for name, level in (("a", ""), ("b", "c2"), ("c", " C2"))
    ]
    expected = [("a", f"C{n}", min(n, 4), n == 5) for n in range(1, 6)]
    expected += [
        ("b", "C1", 1, False),
        ("b", "C2", 2, False),
        ("c", "invalid", 0, False),
    ]
    return (
        {"failure_reports": reports},
        "report_name level item_count has_graph",
        expected,
    )


@case
def diagnosis_grounding():
    specs = [
        (None, ["own", "other"]),
        ("freeform", ["own", "other"]),
        ("grounded", ["own", None, "own"]),
        (None, None),
    ]
    diagnoses = [{"mode": mode, "evidence_refs": refs} for mode, refs in specs]
    reports = [
        make_report("a", {"id": "own"}, diagnoses=diagnoses),
        make_report("b", {"id": "other"}),
    ]
    expected = [
        (1, ["own"], False),
        (2, ["other", "own"], False),
        (3, ["own"], True),
        (4, [], False),
    ]
    return {"failure_reports": reports}, "position kept_refs grounded", expected


@case
def failure_pattern_cube():
    diagnoses = [
        {"component": "db", "severity": "critical"},
        {"category": "unknown", "component": "db"},
    ]
    expected = [
        (category, component, 2, 1, 1)
        for category in (None, "unknown")
        for component in (None, "db")
    ]
    tables = {
        "failure_reports": [make_report("a", diagnoses=diagnoses), make_report("b")]
    }
    return tables, "category component diagnoses critical reports", expected


@case
def failure_clusters():
    evidence_ids = {"a": ["x"], "b": ["y"], "c": ["x", "y", None], "d": [None]}
    reports = [
        make_report(name, *({"id": item, "relevance": "high"} for item in items))
        for name, items in evidence_ids.items()
    ]
    reports.append(make_report("e", {"id": "x", "relevance": "medium"}))
    expected = [
        ("a", "a", 3),
        ("b", "a", 3),
        ("c", "a", 3),
        ("d", "d", 1),
        ("e", "e", 1),
    ]
    return (
        {"failure_reports": reports},
        "report_name cluster_name cluster_reports",
        expected,
    )


@case
def product_listing():
    created_at_by_id = {1: None, **dict.fromkeys(range(2, 52), at()), 52: at(1)}
    products = [
        {"id": number, "created_at": created_at}
        for number, created_at in created_at_by_id.items()
    ]
    reviews = [
        {"id": number, "product_id": 1, "rating": 1 + (number == 0)}
        for number in range(8)
    ]
    expected = [(1, 1, 0, Decimal("1.13"), 8), (2, 52, 0, None, 0)]
    expected += [(number + 1, number, 0, None, 0) for number in range(2, 50)]
    return (
        {"products": products, "reviews": reviews},
        "position id discount_pct avg_rating review_count",
        expected,
    )


@case
def latest_orders():
    orders = [
        {"id": number, "product_id": number, "created_at": at()}
        for number in range(1, 51)
    ] + [{"id": 51}]
    expected = [
        (1, 51, None),
        (2, 1, "lamp"),
        *((number + 1, number, None) for number in range(2, 50)),
    ]
    return (
        {"shop_orders": orders, "products": [{"id": 1, "name": "lamp"}]},
        "position id product_name",
        expected,
    )


@case
def stock_alerts():
    products = [
        {"id": number, "stock": stock}
        for number, stock in enumerate([-1, 0, 1, 4, 5, None])
    ]
    return (
        {"products": products},
        "stock alert",
        [(0, "out_of_stock"), (1, "low_stock"), (4, "low_stock")],
    )


@case
def catalog_coverage():
    products = [{"id": number, "category_id": number % 4} for number in range(10)]
    reviews = [
        {"id": number, "product_id": number // 2, "rating": 1 + number % 2}
        for number in range(20)
    ]
    reviews.append({"id": 20, "product_id": 99, "rating": 5})
    tables = {
        "products": products,
        "reviews": reviews,
        "categories": [{"id": number} for number in range(1, 5)],
    }
    columns = "products categories_used products_under_two_reviews distinct_ratings sufficient"
    return tables, columns, [(10, 3, 0, 2, True)]


@case
def product_intake():
    overrides = [
        {"price": "1.005", "stock": -2.9},
        {"name": " "},
        {"price": None},
        {"stock": None},
        {"category_id": 9},
    ]
    overrides += [{"price": "99999999.994"}, {"price": "99999999.995"}]
    requests = [
        request(n, CREATE_PRODUCT, {"name": "lamp", "price": 1, **fields})
        for n, fields in enumerate(overrides)
    ]
    expected = [
        (0, 201, Decimal("1.01"), -2),
        (1, 400, None, None),
        (2, 400, None, None),
        (3, 500, None, None),
    ]
    expected += [
        (4, 500, None, None),
        (5, 201, Decimal("99999999.99"), 0),
        (6, 500, None, None),
    ]
    return {"write_requests": requests}, "request_id status price stock", expected


@case
def product_delete_cascade():
    ids_to_delete = [1, 1, 2, 2, 3, None]
    tables = {
        "write_requests": [
            request(number, DELETE_PRODUCT, {}, key)
            for number, key in enumerate(ids_to_delete)
        ],
        "products": [{"id": 1}, {"id": 2}],
        "reviews": [
            {"id": number, "product_id": key, "rating": 3}
            for number, key in enumerate([1, 1, 2])
        ],
        "shop_orders": [{"id": 1, "product_id": 2, "status": "cancelled"}],
    }
    expected = [
        (0, 204, 2),
        (1, 404, 0),
        (2, 500, 0),
        (3, 500, 0),
        (4, 404, 0),
        (5, 404, 0),
    ]
    return tables, "request_id status reviews_deleted", expected


@case
def diff_route_changes():
    matched = [
        "+@app.route('/a')",
        '-\t@app.route("/a")',
        "+ @app.route('/b')",
        "-@app.route('/c')",
    ]
    unmatched = [
        "+# @app.route('/d')",
        "+@app.route('/e",
        " @app.route('/f')",
        "+@app.route('')",
        "+@App.route('/g')",
    ]
    push = {
        "deployment_id": 1,
        "numstat": "1\t1\tapi/OpenAPI.yaml",
        "diff_text": "\n".join(matched + unmatched),
    }
    expected = [
        ("/a", 1, 1, "edited", True),
        ("/b", 1, 0, "added", True),
        ("/c", 0, 1, "removed", True),
    ]
    return (
        {"pr_pushes": [push]},
        "route added_lines removed_lines change spec_touched",
        expected,
    )


@case
def selection_backtest():
    numstats = {1: "1\t1\tapp.py", 2: "1\t1\tstatic/site.css"}
    pushes = [
        {
            "deployment_id": key,
            "head_sha": "c",
            "pushed_at": at(),
            "numstat": numstats[key],
        }
        for key in numstats
    ]
    outcomes = [
        ("e2e", "Failed", 5),
        ("e2e", "Succeeded", 2),
        ("regression", "Succeeded", None),
        ("smoke", "Skipped"),
    ]
    results = [
        dict(zip(("suite", "status", "duration_seconds"), outcome))
        for outcome in outcomes
    ]
    runs = [
        run("a", commit_sha="c", results=results),
        run("unpaired", "Failed", commit_sha="d"),
    ]
    expected = [("e2e", False, 1, 1, 7), ("regression", True, 1, 0, 0)]
    return (
        {"pr_pushes": pushes, "test_resources": runs},
        "suite selected runs failed_runs seconds",
        expected,
    )


@case
def plan_compliance():
    plans = [
        plan("a", confidence=70, must_run=suites("e2e")),
        plan("b", confidence=69, must_run=suites("e2e")),
        plan("c", confidence=70, can_skip=suites("e2e")),
    ]
    runs = [
        run(f"run-{name}", "Failed", plan_name=name, finished_at=at(1))
        for name in "abcd"
    ]
    runs += [
        run("run-e", "Skipped", plan_name="a", finished_at=at(1)),
        run("unfinished", "Failed", plan_name="a"),
    ]
    expected = [
        ("run-a", [], [], "followed"),
        ("run-b", ["contract", "migration", "regression", "smoke"], [], "incomplete"),
        ("run-c", [], ["e2e"], "exceeded"),
        ("run-d", None, None, "no_plan"),
        ("run-e", ["e2e"], [], "incomplete"),
    ]
    return (
        {"test_resources": plans + runs},
        "run_name missing surplus verdict",
        expected,
    )


@case
def frequent_error_signatures():
    texts = (
        [f"ERROR code {number}" for number in range(993)]
        + [" FAIL: a1b22\t"] * 5
        + ["Traceback"] * 2
    )
    lines = [
        line("pod", number, text)
        for number, text in enumerate([*texts, "FAILED", "error", None])
    ]
    expected = [("ERROR code #", 993, 1000), ("FAIL: a#b#", 5, 1000)]
    return (
        {"log_lines": lines + lines[-9:]},
        "signature estimated_lines total_lines",
        expected,
    )


@case
def contract_operation_failures():
    steps = [{"success": True}, {"success": False, "message": "a"}, {"message": "B"}]
    cases = [
        {"operationName": "GET /a", "testStepResults": steps},
        {"testStepResults": [{}]},
    ]
    states = {"a": False, "b": False, "c": True}
    runs = [
        run(
            key,
            contract_json=json.dumps(
                {"inProgress": states[key], "testCaseResults": cases}
            ),
        )
        for key in states
    ]
    expected = [("?", 2, 2, 2, "schema violation"), ("GET /a", 6, 4, 2, "B")]
    return (
        {"test_resources": runs},
        "operation steps failed_steps failed_runs top_message",
        expected,
    )


@case
def results_by_status():
    runs = [run("a", "Succeeded", "Failed", "failed", "Failed"), run("b")]
    return (
        {"test_resources": runs},
        "run_name position label",
        [("a", 2, "e2e: t"), ("a", 4, "e2e: t")],
    )


@case
def recent_preview_events():
    events = [event(0, 1), *(event(number, 0) for number in range(1, 22)), event(21, 0)]
    expected = list(enumerate([0, *range(21, 2, -1)], 1))
    return {"reconcile_events": events}, "position event_id", expected


@case
def previews_touching_path():
    path = "db/migrations/"
    changed_paths = [[path, path], ["docs/", path], [path + "1.sql"], ["db/"], None]
    events = [
        event(number, number, file_patterns=paths)
        for number, paths in enumerate(changed_paths)
    ]
    events += [event(5, -1, type="Error", file_patterns=[path])] * 2
    return (
        {"reconcile_events": events},
        "events errors first_at last_at",
        [(3, 1, at(-1), at(1))],
    )


@case
def spec_generations():
    updates = [
        update(1, number, "Running", spec={"ttl": ttl})
        for number, ttl in enumerate(["1h", "1h", "2h", "1h"])
    ]
    expected = [
        (1, at(0), "1h", []),
        (2, at(2), "2h", ["ttl"]),
        (3, at(3), "1h", ["ttl"]),
    ]
    return (
        {"preview_updates": updates * 2},
        "generation observed_at ttl changed",
        expected,
    )


@case
def tier_usage():
    specs = [
        {"resource_tier": "small", "replicas": 3},
        {"resource_tier": "huge"},
        None,
        {"resource_tier": "large"},
    ]
    updates = [
        update(number, 1, "Running", spec=spec) for number, spec in enumerate(specs)
    ]
    updates += [
        update(0, 0, "Running", spec=specs[3]),
        update(3, 2, "Running", "DELETED", spec=specs[3]),
    ]
    expected = [("medium", 2, 400, 1024), ("small", 1, 300, 768)]
    return (
        {"preview_updates": updates},
        "resource_tier deployments request_millicores limit_mib",
        expected,
    )


@case
def push_feedback_times():
    resources = [
        run("a", "Failed", correlation_id="1", finished_at=at(5)),
        run("b", "Succeeded", correlation_id="1", finished_at=at(9.9)),
        run("c", "Succeeded", correlation_id="2"),
    ]
    tables = {
        "pr_pushes": [
            {"deployment_id": number, "preview": "pr", "pushed_at": at(0.5)}
            for number in range(1, 5)
        ],
        "preview_updates": [
            update(number, number - 1, "Running", correlation_id=str(number))
            for number in (1, 2, 3)
        ],
        "test_resources": resources,
        "failure_reports": [make_report("a", correlation_id="3", detected_at=at(7.5))],
    }
    expected = [
        (1, -1, 9, None, "passed"),
        (2, 0, None, None, "unfinished"),
        (3, 1, None, 7, "failed"),
    ]
    expected.append((4, None, None, None, "untested"))
    return (
        tables,
        "deployment_id running_seconds tested_seconds report_seconds verdict",
        expected,
    )


@pytest.mark.side_by_side
@pytest.mark.parametrize("job", CASES)
def test_job_returns_expected_rows(spark, tmp_path, job):
    tables, columns, expected = CASES[job]()
    assert (
        records(
            JOBS[job](spark, write_source(tmp_path / job, **tables)), *columns.split()
        )
        == expected
    )
