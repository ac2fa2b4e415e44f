WITH environments AS (
    SELECT deployment_id, first(correlation_id ORDER BY observed_at, resource_version) AS correlation_id,
        min(observed_at) FILTER (phase = 'Running') AS running_at
    FROM preview_updates GROUP BY deployment_id
), plans AS (
    SELECT correlation_id, max(produced_at) AS planned_at FROM test_resources WHERE kind = 'TestPlan' GROUP BY 1
), runs AS (
    SELECT correlation_id, name, finished_at, len([r FOR r IN results IF r.status = 'Failed']) AS failures
    FROM test_resources WHERE kind = 'TestRun'
    QUALIFY row_number() OVER (PARTITION BY correlation_id ORDER BY created_at DESC, name DESC) = 1
), reports AS (
    SELECT correlation_id, min(detected_at) AS reported_at FROM failure_reports GROUP BY 1
)
SELECT deployment_id, preview,
    floor((epoch_us(running_at) - epoch_us(pushed_at)) / 1e6)::BIGINT AS running_seconds,
    floor((epoch_us(planned_at) - epoch_us(pushed_at)) / 1e6)::BIGINT AS plan_seconds,
    floor((epoch_us(finished_at) - epoch_us(pushed_at)) / 1e6)::BIGINT AS tested_seconds,
    floor((epoch_us(reported_at) - epoch_us(pushed_at)) / 1e6)::BIGINT AS report_seconds,
    coalesce(failures, 0) AS failed_tests,
    CASE
        WHEN reported_at IS NOT NULL OR failed_tests > 0 THEN 'failed'
        WHEN name IS NULL THEN 'untested'
        WHEN finished_at IS NULL THEN 'unfinished'
        ELSE 'passed'
    END AS verdict
FROM pr_pushes
LEFT JOIN environments USING (deployment_id)
LEFT JOIN plans USING (correlation_id)
LEFT JOIN runs USING (correlation_id)
LEFT JOIN reports USING (correlation_id)
