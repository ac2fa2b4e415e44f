WITH parts(correlation_id, part, failures, happened_at) AS (
    SELECT correlation_id, kind, len([r FOR r IN results IF r.status = 'Failed']), created_at FROM test_resources
    UNION ALL
    SELECT correlation_id, if(type = 'Error', 'error', 'event'), 0, occurred_at
    FROM (SELECT DISTINCT * FROM reconcile_events)
    UNION ALL
    SELECT correlation_id, 'report', 0, detected_at FROM failure_reports
)
SELECT correlation_id, count(*) FILTER (part = 'TestPlan') AS plans, count(*) FILTER (part = 'TestRun') AS runs,
    coalesce(sum(failures) FILTER (part = 'TestRun'), 0)::BIGINT AS failed_tests,
    count(*) FILTER (part IN ('event', 'error')) AS events, count(*) FILTER (part = 'error') AS errors,
    count(*) FILTER (part = 'report') AS reports, min(happened_at) AS first_at, max(happened_at) AS last_at
FROM parts WHERE correlation_id IS NOT NULL
GROUP BY correlation_id
