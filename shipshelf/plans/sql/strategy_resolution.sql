WITH deployments AS (
    SELECT deployment_id, preview, correlation_id, spec.strategy.mode, spec.strategy.manual_plan,
        coalesce(spec.strategy.threshold, 70) AS threshold, coalesce(spec.strategy.timeout_seconds, 60) AS patience,
        coalesce(spec.strategy.fallback, 'Full') AS fallback
    FROM preview_updates
    QUALIFY row_number() OVER (PARTITION BY deployment_id ORDER BY observed_at, resource_version) = 1
), plans AS (
    SELECT name, correlation_id, created_at, produced_at, coalesce(confidence, 0) AS confidence,
        list_distinct([t.suite FOR t IN coalesce(must_run, [])]) AS must,
        list_distinct([t.suite FOR t IN coalesce(should_run, [])]) AS should,
        list_distinct([t.suite FOR t IN coalesce(can_skip, [])]) AS skippable
    FROM test_resources WHERE kind = 'TestPlan'
), latest AS (
    SELECT correlation_id, last(name ORDER BY created_at, name) AS latest_plan FROM plans GROUP BY correlation_id
), judged AS (
    SELECT deployment_id, preview, fallback, must, should,
        CASE
            WHEN mode = 'Manual' THEN if(name IS NULL, 'Error', 'Manual')
            WHEN mode IS DISTINCT FROM 'Auto' THEN 'FullSuite'
            WHEN produced_at IS NULL OR produced_at > created_at + to_seconds(patience)
                THEN if(fallback = 'Error', 'Error', 'Timeout')
            WHEN confidence < threshold OR list_has_any(must, skippable) THEN 'Rejected'
            ELSE 'Agent'
        END AS source
    FROM deployments
    LEFT JOIN latest USING (correlation_id)
    LEFT JOIN plans ON name = if(mode = 'Manual', manual_plan, latest_plan)
)
SELECT deployment_id, preview, source,
    CASE
        WHEN source IN ('Agent', 'Manual')
            THEN coalesce(array_to_string(list_sort(list_distinct(must || should)), ','), '')
        WHEN source = 'Error' OR (source = 'Timeout' AND fallback = 'Skip') THEN ''
        WHEN source = 'Timeout' AND fallback = 'Smoke' THEN 'smoke'
        ELSE 'contract,e2e,migration,regression,smoke'
    END AS suites
FROM judged
