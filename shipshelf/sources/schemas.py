"""Schema definitions for the input tables."""

CATALOG_TABLES = ("categories", "products", "reviews", "shop_orders")

PLANNED_TESTS = "array<struct<suite string, name string, reason string>>"
_TASK = "struct<enabled boolean, command array<string>>"
_KEY_VALUES = "array<struct<key string, value string>>"

TABLE_SCHEMAS = {
    "categories": "id bigint, name string, slug string",
    "products": """
        id bigint, name string, description string, category_id bigint, price decimal(10,2), stock int,
        discount_pct decimal(5,2), created_at timestamp""",
    "reviews": "id bigint, product_id bigint, author string, rating int, comment string, created_at timestamp",
    "shop_orders": "id bigint, product_id bigint, quantity int, status string, created_at timestamp",
    "write_requests": "request_id bigint, received_at timestamp, route string, product_id bigint, body string",
    "pr_pushes": """
        deployment_id bigint, preview string, pr_number bigint, pushed_at timestamp, base_sha string,
        head_sha string, numstat string, diff_text string, pr_json string, file_pages array<string>,
        comments array<struct<id bigint, body string>>""",
    "preview_updates": f"""
        resource_version bigint, deployment_id bigint, preview string, correlation_id string, change_type string,
        observed_at timestamp, created_at timestamp, phase string, url string,
        spec struct<
            ttl string, resource_tier string, replicas int, requires_approval boolean,
            migration {_TASK}, data_load {_TASK},
            telemetry struct<enabled boolean, language string, go_target string>,
            code_host struct<enabled boolean, owner string, repo string, token_ref string>,
            enrichment struct<enabled boolean, data_enabled boolean, tests_enabled boolean, data_needed boolean>,
            strategy struct<mode string, threshold int, timeout_seconds int, fallback string, manual_plan string>>""",
    "test_resources": f"""
        name string, kind string, preview string, correlation_id string, commit_sha string, created_at timestamp,
        produced_by string, produced_at timestamp, expires_at timestamp, confidence int,
        must_run {PLANNED_TESTS}, should_run {PLANNED_TESTS}, can_skip {PLANNED_TESTS}, rationale string,
        plan_name string, finished_at timestamp,
        results array<struct<suite string, name string, status string, duration_seconds int>>,
        contract_json string""",
    "reconcile_events": """
        event_id bigint, preview string, type string, test_suite string, outcome string, message string,
        file_patterns array<string>, occurred_at timestamp, correlation_id string""",
    "log_lines": """
        preview string, correlation_id string, job string, pod string, line_no int, logged_at timestamp,
        line string""",
    "traces": f"""
        trace_id string,
        spans array<struct<
            span_id string, parent_id string, process_id string, operation string, start_us bigint,
            duration_us bigint, tags array<struct<key string, type string, value string>>,
            logs array<struct<fields {_KEY_VALUES}>>>>,
        processes array<struct<process_id string, service string, tags {_KEY_VALUES}>>""",
    "failure_reports": """
        name string, preview string, correlation_id string, commit_sha string, detected_at timestamp,
        failed_phase string, failed_suite string, level string,
        evidence array<struct<
            id string, type string, source string, resource string, message string, observed_at timestamp,
            relevance string, redacted boolean>>,
        diagnoses array<struct<
            engine string, mode string, level string, category string, component string, severity string,
            probable_cause string, evidence_refs array<string>>>,
        agent_reply string, true_category string, true_component string""",
}
