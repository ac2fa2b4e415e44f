"""Generate small random tables of dirty but schema-valid data.

Values are sampled from short lists so that ties, boundary values and duplicate keys are common. Any column can be
null unless the table guarantees otherwise. All content, including secrets and malformed JSON, is synthetic.
"""

import json
import random
from collections.abc import Callable
from decimal import Decimal

from tests.support.tables import at

SUITES = ["smoke", "migration", "contract", "regression", "e2e", "Smoke", ""]
PREVIEWS = ["pr-1", "pr-1", "pr-1", "pr-2", "pr-3", "PR-1"]
CYCLES = ["c1", "c1", "c2", "c3", "c4", ""]
COMMITS = ["aa", "bb", "cc", "dd", "ee", "ff"]
PHASES = [
    "Pending",
    "Provisioning",
    "Provisioning",
    "Running",
    "AwaitingTestPlan",
    "Failed",
]
LEVELS = ["C1", "c2", "C3", "C4", "C5", "c5", "C5", "", " C5", "C9"]
CATEGORIES = [
    "database",
    "application",
    "infrastructure",
    "test-reliability",
    "unknown",
    "Database",
]
EVIDENCE_TYPES = [
    "PodLog",
    "JobLog",
    "KubernetesEvent",
    "TestResult",
    "TraceSpan",
    "TraceSpan",
    "podlog",
]
EVIDENCE_IDS = [*(f"e{number}" for number in range(12)), "É", "z", ""]
NAMES = [
    "Lamp",
    "lamp",
    "Café Steel",
    "CAFÉ",
    "cafe",
    "stéel",
    "st\nel",
    "100 g",
    "",
    " ",
    "🛒" * 101,
    "文具",
    "\uffff",
]
PATHS = [
    *(
        "db/migrations/1.sql",
        "api/OpenAPI.yaml",
        "api/openapi.yml",
        "src/a.ts",
        "lib/a.ts",
        "web/x.tsx",
        "README",
    ),
    *(
        "readme.md",
        "docs/x.py",
        "cmd",
        "package.json",
        "frontend.py",
        "k8s/a.yaml",
        "a b\tc.py",
        "src/{a => b}.go",
    ),
    *("x/versions/1.py", "é/ü.RS", "a.py\r", "b.proto", ""),
]
LINES = [
    *(
        "PASS smoke /a: 200",
        "FAIL smoke: timeout",
        "  FAIL  GET /a  — bad: body",
        "PASS: a",
        "FAIL: a — x: y",
        "PASS",
    ),
    *(
        "PASSED a",
        "FAIL ",
        "FAIL:",
        "\x1b[32mPASS a",
        "\vPASS e2e b \f",
        "\xa0PASS a",
        "PASS e2e",
        "FAIL e2e — x",
    ),
    *(
        "FAIL a: expected 200 got 500",
        "FAIL: expected 200 got 5000, expected 201 got 404",
        "PASS expected 200 got 200",
    ),
    *(
        "Results: 1 passed, 0 failed",
        "2 passed, 1 failed ",
        "3/2 request(s) passed",
        "1234567890 passed, 0 failed",
    ),
    *(
        "ERROR 12 of 345",
        "Traceback (7)",
        "request Timed Out",
        "TIMEOUT",
        "",
        "PASS smoke a\nb: c\nd",
        "FAIL : a",
    ),
    *(
        "db://u:fake:pw@h a://:x@h",
        "myTOKEN=fake1 Secret= x",
        "bearer fake2 password=a://u:p@h",
        "token=[REDACTED]",
    ),
]
MESSAGES = [
    *(
        "Evicted",
        "no such COLUMN",
        "X not set",
        "slow",
        "Timeout",
        "slow timeout",
        "Exception",
        "retry",
    ),
    *("back-off", "ok"),
]
NUMBERS = [
    *(
        "0",
        "1",
        "1",
        "2",
        "2",
        "3",
        "4",
        "5",
        "6",
        "-1",
        "2.9",
        "0.5",
        "-0.5",
        "3.0",
        "1e0",
        "100",
        "101",
        "999.995",
    ),
    *(
        "33.335",
        "1000000000000",
        "9223372036854775807",
        "9223372036854775808",
        "1e30",
        '"2"',
        '"-1"',
        '"2.5"',
    ),
    *('"many"', '""', "null", "true", "[1]", '{"quantity":1}'),
]
INVALID_JSON_OBJECTS = [
    "",
    "null",
    "[]",
    "7",
    '"text"',
    "{'a': 1}",
    "a=1",
    '[{"quantity": 1}]',
    '{"quantity": 2} trailing',
]


class DirtyTableGenerator:
    """Seeded generator of dirty test rows, with one method per table."""

    def __init__(self, seed: int):
        self.random = random.Random(seed)

    def pick(self, *values):
        return self.random.choice(values)

    def maybe(self, *values):
        return None if self.random.random() < 0.12 else self.pick(*values)

    def some(self, factory: Callable, max_size: int = 4):
        return self.maybe(
            [self.maybe(factory()) for _ in range(self.random.randint(0, max_size))]
        )

    def time(self):
        seconds = self.pick(
            0,
            0,
            30,
            60,
            60.000001,
            299.5,
            300,
            301,
            900,
            901,
            1800,
            2701,
            4501,
            86280,
            86399.999999,
        )
        return at(seconds, days=self.pick(0, 0, 0, 1, 1, 2, 24, 31))

    def feed(self, rows: list[dict]) -> list[dict]:
        rows = rows + self.random.choices(rows, k=len(rows) // 8)
        self.random.shuffle(rows)
        return rows

    def document(self, value) -> str | None:
        text = json.dumps(value, ensure_ascii=self.pick(True, False))
        return self.maybe(
            *[text] * 8,
            text[: self.random.randrange(len(text))],
            self.pick(*INVALID_JSON_OBJECTS),
            "{}",
        )

    def product_id(self):
        return self.maybe(1, 1, self.random.randint(0, 12), self.random.randint(0, 90))

    def categories(self):
        return [
            {"id": n, "name": self.pick(*NAMES), "slug": self.pick("a", "A", f"s{n}")}
            for n in range(1, 9)
        ]

    def products(self):
        return [
            {
                "id": n,
                "name": self.pick(*NAMES),
                "description": self.maybe("", 'two\n"lines"'),
                "category_id": self.maybe(1, 1, 2, 3, 4, 5, 99),
                "price": Decimal(
                    self.pick("10.10", "0.00", "-0.05", "0.01", "99999999.99")
                ),
                "stock": 60 if n == 1 else self.pick(-1, 0, 1, 4, 5, 9, 2**31 - 1),
                "discount_pct": self.maybe(
                    *map(
                        Decimal,
                        ("0", "0.4", "5", "29.5", "30", "100", "250", "-999.99"),
                    )
                ),
                "created_at": self.maybe(self.time()),
            }
            for n in range(70)
        ]

    def reviews(self):
        return [
            {
                "id": n,
                "product_id": self.product_id(),
                "author": "someone",
                "rating": self.pick(1, 2, 3, 4, 5, 5, 0, 9),
                "comment": self.maybe("", "fine\\"),
                "created_at": self.maybe(self.time()),
            }
            for n in range(150)
        ]

    def shop_orders(self):
        return [
            {
                "id": n * 7,
                "product_id": self.maybe(1, 2, 3, 40, 500),
                "quantity": self.pick(0, 1, 2),
                "status": self.pick("pending", "shipped", "Pending", "cancelled "),
                "created_at": self.maybe(self.time()),
            }
            for n in range(60)
        ]

    def write_requests(self):
        texts = [
            *map(
                json.dumps, [*NAMES, "a", " a\u3000", "b", "x" * 99 + " y", "z" * 501]
            ),
            "null",
            "12",
            "true",
        ]
        route_fields = {
            "POST /api/categories": {"name": texts, "slug": texts},
            "POST /api/products": dict.fromkeys(
                ["price", "stock", "discount_pct", "category_id"], NUMBERS
            )
            | {"name": texts, "description": texts},
            "POST /api/products/{id}/reviews": {
                "rating": NUMBERS,
                "author": texts,
                "comment": texts,
            },
            "POST /api/orders": {
                "product_id": NUMBERS,
                "quantity": NUMBERS,
                "Quantity": NUMBERS,
            },
            "DELETE /api/products/{id}": {},
            "GET /api/stats": {},
        }

        def make_request(request_id: int) -> dict:
            route = self.pick(*route_fields, "POST /api/orders", "POST /api/products")
            fields = [
                f'"{name}": {self.pick(*values)}'
                for name, values in route_fields[route].items()
                if self.maybe(True)
            ]
            body = "{" + ", ".join(fields) + "}"
            return {
                "request_id": request_id,
                "received_at": self.time(),
                "route": route,
                "product_id": self.product_id(),
                "body": self.maybe(
                    *[body] * 10, body[:-1], self.pick(*INVALID_JSON_OBJECTS)
                ),
            }

        return self.feed([make_request(n) for n in range(900)])

    def pr_pushes(self):
        def make_numstat_line() -> str:
            counts = self.pick(
                *["3\t1\t"] * 6, "-\t-\t", "007\t-\t", "x\t1\t", "3\t", " 1\t1\t", ""
            )
            return counts + self.pick(*PATHS)

        def make_file_entry() -> dict:
            fields = {
                "filename": self.maybe(*PATHS),
                "status": "added",
                "additions": self.maybe(3),
                "patch": self.maybe("é" * 301, ""),
            }
            return {name: value for name, value in fields.items() if self.maybe(True)}

        def make_comment() -> dict:
            return {
                "id": self.maybe(1, 2, 3),
                "body": self.maybe(heading + "!", " " + heading),
            }

        diff_lines = [
            *(
                '+@app.route("/a")',
                "-\t @app.route('/a', methods=[])",
                '-@app.route("/b")',
                '+# @app.route("/c")',
            ),
            *(
                '+@app.route("")',
                '+@app.route("/open',
                ' @app.route("/d")',
                'x\r+@app.route("/e")',
            ),
            *("+token=fake3", " \t"),
        ]
        heading = "## 🔍 PR Diff Analysis"
        pushes = [
            {
                "deployment_id": n,
                "preview": self.pick(*PREVIEWS),
                "pr_number": self.random.randint(1, 12),
                "pushed_at": self.time(),
                "base_sha": "00",
                "head_sha": self.pick(*COMMITS[1:]),
                "numstat": self.maybe(
                    "\n".join(
                        make_numstat_line() for _ in range(self.random.randint(0, 4))
                    )
                ),
                "diff_text": self.maybe(
                    "\n".join(
                        self.random.choices(diff_lines, k=self.random.randint(0, 4))
                    )
                ),
                "pr_json": self.document(
                    {
                        "number": self.maybe(n),
                        "title": self.maybe(" a "),
                        "user": self.maybe({"login": "someone"}, {}),
                        "base": self.maybe({"ref": "main"}),
                        "head": self.maybe({"ref": "fix", "sha": "aa"}),
                        "body": self.maybe("🛒" * 501, ""),
                        "created_at": self.maybe(
                            "2026-02-09T00:00:00Z",
                            "2026-02-09T01:00:00.5+02:00",
                            "soon",
                        ),
                    }
                ),
                "file_pages": self.some(
                    lambda: self.document(self.some(make_file_entry, 3))
                ),
                "comments": self.some(make_comment),
            }
            for n in range(60)
        ]
        for push, padding in zip(pushes, range(65_531, 65_537)):
            push["diff_text"] = "x" * padding + "🛒"
        return pushes

    def preview_updates(self):
        def make_flag():
            return self.maybe(True, True, False, None)

        def make_spec() -> dict:
            return {
                "ttl": self.maybe(
                    "48h", "30m", "0m", "999999h", "1234567h", "2d", "48H", "", "1h\n"
                ),
                "resource_tier": self.maybe("small", "medium", "large", "Large"),
                "replicas": self.maybe(0, 1, 3, 4, 5, 6),
                "requires_approval": make_flag(),
                "migration": self.maybe(
                    {"enabled": make_flag(), "command": self.some(lambda: "up", 2)}
                ),
                "data_load": self.maybe(
                    {"enabled": make_flag(), "command": self.some(lambda: "", 2)}
                ),
                "telemetry": self.maybe(
                    {
                        "enabled": make_flag(),
                        "language": self.maybe("go", "Go", ""),
                        "go_target": self.maybe("a", ""),
                    }
                ),
                "code_host": self.maybe(
                    {
                        "enabled": make_flag(),
                        "owner": self.maybe("o"),
                        "repo": self.maybe("r", "r", ""),
                        "token_ref": self.maybe("t"),
                    }
                ),
                "enrichment": self.maybe(
                    {
                        "enabled": make_flag(),
                        "data_enabled": make_flag(),
                        "tests_enabled": make_flag(),
                        "data_needed": make_flag(),
                    }
                ),
                "strategy": self.maybe(
                    {
                        "mode": self.maybe(
                            "Auto", "Auto", "Auto", "Manual", "FullSuite", "auto"
                        ),
                        "threshold": self.maybe(0, 70, 71),
                        "timeout_seconds": self.maybe(0, 60, 2**31 - 1),
                        "fallback": self.maybe(
                            "Full", "Skip", "Error", "Smoke", "other"
                        ),
                        "manual_plan": self.maybe("r1", "r2", "r3", "r4", "gone"),
                    }
                ),
            }

        return self.feed(
            [
                {
                    "resource_version": n,
                    "deployment_id": self.pick(1, *self.random.choices(range(70), k=3)),
                    "preview": self.pick(*PREVIEWS),
                    "correlation_id": self.maybe(
                        *CYCLES, f"x{self.random.randrange(20)}"
                    ),
                    "change_type": self.pick(
                        "ADDED", "MODIFIED", "MODIFIED", "MODIFIED", "DELETED"
                    ),
                    "observed_at": self.time(),
                    "created_at": self.pick(
                        at(), at(days=31), at(days=40), self.time()
                    ),
                    "phase": self.maybe(*PHASES),
                    "url": self.maybe("a", "a", ""),
                    "spec": make_spec(),
                }
                for n in range(350)
            ]
        )

    def test_resources(self):
        def make_plan_entry() -> dict:
            return {
                "suite": self.maybe(*SUITES),
                "name": "all",
                "reason": self.maybe("docs", ""),
            }

        def make_result() -> dict:
            return {
                "suite": self.maybe(*SUITES),
                "name": self.maybe("a", "a", "b", "token=fake4", ""),
                "status": self.maybe(
                    *["Succeeded", "Failed"] * 3,
                    "Skipped",
                    "Running",
                    "Pending",
                    "failed",
                ),
                "duration_seconds": self.maybe(0, 3, 3, 2**31 - 1),
            }

        def make_step_result() -> dict:
            return {
                "success": self.maybe(True, False, "true", 1),
                "message": self.maybe("b", "a", ""),
            }

        def make_case_result() -> dict:
            steps = self.some(make_step_result)
            return {
                "operationName": self.maybe("GET /a", "GET /b", "?"),
                "testStepResults": steps,
            }

        return [
            {
                "name": f"r{n}",
                "kind": self.pick(
                    "TestPlan", "TestPlan", "TestRun", "TestRun", "Other"
                ),
                "preview": self.pick(*PREVIEWS, f"pr-{self.random.randrange(10, 30)}"),
                "correlation_id": self.maybe(*CYCLES, f"x{self.random.randrange(20)}"),
                "commit_sha": self.maybe(*COMMITS),
                "created_at": self.time(),
                "produced_at": self.maybe(self.time()),
                "expires_at": self.maybe(self.time()),
                "confidence": self.maybe(5, 69, 70, 80, 100, 130, -5),
                "must_run": self.some(make_plan_entry, 2),
                "should_run": self.some(make_plan_entry, 2),
                "can_skip": self.some(make_plan_entry, 3),
                "rationale": f"plan {n}",
                "plan_name": f"r{n // 3}" if n % 7 else None,
                "finished_at": self.maybe(self.time()),
                "results": self.some(make_result, 8),
                "contract_json": self.document(
                    {
                        "success": self.maybe(True, False, "true"),
                        "inProgress": self.maybe(False, False, False, True, 0),
                        "testCaseResults": self.some(make_case_result),
                    }
                ),
            }
            for n in range(200)
        ]

    def reconcile_events(self):
        patterns = [
            "db/migrations/",
            "db/",
            "api/",
            "src/a",
            "README",
            "r",
            "é/",
            "",
            "db/migrations/1.sql.bak",
        ]
        return self.feed(
            [
                {
                    "event_id": n,
                    "preview": self.pick(*PREVIEWS),
                    "type": self.pick(
                        *["TestStarted", "TestFinished"] * 3,
                        "TestFinished",
                        "Error",
                        "Ready",
                        "error",
                    ),
                    "test_suite": self.maybe("smoke", "smoke", "e2e", ""),
                    "outcome": self.maybe(
                        "Succeeded", "Succeeded", "Succeeded", "Failed", "Unknown"
                    ),
                    "message": self.maybe(
                        "fine", "token=fake5", "token=fake6", "token=[REDACTED]"
                    ),
                    "file_patterns": self.some(lambda: self.pick(*patterns)),
                    "occurred_at": self.time(),
                    "correlation_id": self.maybe(*CYCLES),
                }
                for n in range(600)
            ]
        )

    def log_lines(self):
        lines = []
        for pod_index in range(90):
            source = {
                "preview": self.pick(*PREVIEWS),
                "correlation_id": self.maybe(*CYCLES),
                "job": self.pick(
                    *(f"{suite}-tests" for suite in SUITES),
                    "a/b=c-tests",
                    "backend",
                    "db-migrate",
                ),
                "pod": f"pod-{pod_index}",
            }
            line_numbers = [
                n
                for n in range(
                    1, 130 if pod_index % 9 == 0 else self.random.randint(2, 7)
                )
                if self.maybe(True)
            ]
            for n in line_numbers:
                lines.append(
                    source
                    | {
                        "line_no": n,
                        "logged_at": self.time(),
                        "line": self.maybe(*LINES, f"line {n}"),
                    }
                )
        return self.feed(lines)

    def traces(self):
        def make_tag() -> dict:
            return {
                "key": self.maybe("error", "error", "http.status_code", "other"),
                "type": self.maybe("bool", "int64", "string"),
                "value": self.maybe(
                    "true", "true", "true", "false", "false", "0", "", "500"
                ),
            }

        def make_log_field() -> dict:
            return {
                "key": self.maybe("message", "event", "x"),
                "value": self.maybe("a", "b"),
            }

        def make_span() -> dict:
            return {
                "span_id": self.maybe(*"abcdeé"),
                "parent_id": self.maybe(*"abcdeéx"),
                "process_id": self.maybe("p1", "p2", "p9"),
                "operation": self.maybe("get", "put", "?"),
                "start_us": self.maybe(int(self.time().timestamp()) * 1_000_000),
                "duration_us": self.maybe(
                    0, 1500, 4_999_999, 5_000_000, 30_000_000, 270_000_000
                ),
                "tags": self.some(make_tag, 2),
                "logs": self.some(lambda: {"fields": self.some(make_log_field, 2)}, 2),
            }

        def make_process() -> dict:
            tag_values = {
                "preview.name": PREVIEWS,
                "preview.pr_number": ["7", "-7", "7.0", "x", ""],
                "preview.branch": ["fix"],
            }
            keys = self.random.choices(list(tag_values), k=3)
            return {
                "process_id": self.maybe("p1", "p2"),
                "service": self.maybe("api", "api", "API", "proxy"),
                "tags": self.maybe(
                    [
                        self.maybe({"key": key, "value": self.maybe(*tag_values[key])})
                        for key in keys
                    ]
                ),
            }

        return [
            {
                "trace_id": f"t{n}",
                "spans": self.some(make_span, self.pick(1, 7)),
                "processes": self.some(make_process),
            }
            for n in range(700)
        ]

    def failure_reports(self):
        def make_evidence() -> dict:
            return {
                "id": self.maybe(*EVIDENCE_IDS),
                "type": self.maybe(*EVIDENCE_TYPES),
                "source": self.maybe("controller"),
                "resource": self.maybe("pod/a", "pod/b"),
                "message": self.maybe(*MESSAGES, *MESSAGES[3:]),
                "relevance": self.maybe(
                    "high", "medium", "low", "High", None, None, None, None
                ),
                "redacted": self.maybe(True, False),
            }

        def make_diagnosis() -> dict:
            return {
                "engine": self.maybe("rule", "model", ""),
                "mode": self.maybe("grounded", "freeform", "other"),
                "level": self.maybe(*LEVELS),
                "category": self.maybe(*CATEGORIES),
                "component": self.maybe("backend", "tests"),
                "severity": self.maybe("critical", "info"),
                "evidence_refs": self.some(lambda: self.pick(*EVIDENCE_IDS), 3),
            }

        def make_part() -> dict:
            return {
                "kind": self.maybe("text", "text", "data"),
                "text": self.maybe(" a\n", ""),
            }

        def make_content() -> dict:
            return {"parts": self.some(make_part, 2)}

        def make_status() -> dict:
            return {
                "state": self.maybe("completed", "completed", "failed"),
                "message": self.maybe(make_content()),
            }

        return [
            {
                "name": f"{self.pick('f', 'F', 'é')}{n}",
                "preview": self.pick(*PREVIEWS),
                "correlation_id": self.maybe("c1", "c9"),
                "commit_sha": self.maybe(*COMMITS),
                "detected_at": self.time(),
                "failed_phase": self.maybe("Running"),
                "failed_suite": self.maybe(*SUITES),
                "level": self.maybe(*LEVELS),
                "evidence": self.some(make_evidence, 6),
                "diagnoses": self.some(make_diagnosis, 3),
                "agent_reply": self.document(
                    {
                        "error": self.pick(None, None, None, None, {}, False),
                        "result": self.maybe(
                            {
                                "status": self.maybe(make_status()),
                                "artifacts": self.some(make_content, 2),
                            }
                        ),
                    }
                ),
                "true_category": self.maybe(*CATEGORIES),
                "true_component": self.maybe("backend", "tests"),
            }
            for n in range(90)
        ]
