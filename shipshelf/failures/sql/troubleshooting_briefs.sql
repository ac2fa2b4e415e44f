WITH failures AS (
    SELECT name AS run_name, r.suite, preview, correlation_id, commit_sha, plan_name, r.name AS text
    FROM (SELECT *, unnest(results) AS r FROM test_resources WHERE kind = 'TestRun')
    WHERE r.status = 'Failed' AND r.suite IS NOT NULL
), last_lines AS (
    SELECT *, coalesce(line, '') AS text FROM (SELECT DISTINCT * FROM log_lines)
    QUALIFY row_number() OVER (
        PARTITION BY preview, correlation_id, job ORDER BY logged_at DESC, pod DESC, line_no DESC
    ) <= 10
), redactions AS (
    SELECT text,
        regexp_replace(
            regexp_replace(text, '(://[^ \t-\r/@:]+:)[^ \t-\r/@]+@', '\1[REDACTED]@', 'g'),
            '(password=|token=|secret=|Bearer )[^ \t-\r]+', '\1[REDACTED]', 'gi'
        ) AS clean
    FROM (SELECT text FROM failures UNION SELECT text FROM last_lines)
), suites AS (
    SELECT run_name, suite, suite || '-tests' AS job, preview, correlation_id, commit_sha, plan_name,
        list_sort(list_distinct(list(clean))) AS failed_tests
    FROM failures LEFT JOIN redactions USING (text) GROUP BY ALL
), outputs AS (
    SELECT preview, correlation_id, job, string_agg(clean, chr(10) ORDER BY logged_at, pod, line_no) AS output
    FROM last_lines JOIN redactions USING (text) GROUP BY ALL
), commits AS (
    SELECT head_sha AS commit_sha, pr_number, try_cast(pr_json AS JSON) ->> '$.head.ref' AS branch FROM pr_pushes
    QUALIFY row_number() OVER (PARTITION BY head_sha ORDER BY pushed_at, deployment_id) = 1
), plans AS (
    SELECT name AS plan_name, confidence AS plan_confidence, rationale AS plan_rationale,
        list_distinct([t.suite FOR t IN coalesce(should_run, [])]) AS should,
        list_sort(list_distinct([t.suite FOR t IN coalesce(can_skip, []) IF NOT list_contains(should, t.suite)]))
            AS plan_skips
    FROM test_resources WHERE kind = 'TestPlan'
)
SELECT run_name, suite, preview, failed_tests, pr_number, branch, plan_name, plan_confidence, plan_rationale,
    plan_skips, output
FROM suites
LEFT JOIN commits USING (commit_sha)
LEFT JOIN plans USING (plan_name)
LEFT JOIN outputs USING (preview, correlation_id, job)
