WITH plans AS (
    SELECT name, preview, confidence, created_at FROM test_resources WHERE kind = 'TestPlan' AND confidence IS NOT NULL
), history AS (
    SELECT name, type, test_suite, outcome
    FROM plans JOIN (SELECT DISTINCT * FROM reconcile_events) USING (preview)
    WHERE occurred_at < created_at
    QUALIFY row_number() OVER (PARTITION BY name ORDER BY occurred_at DESC, event_id DESC) <= 10
), flaky AS (
    SELECT name, test_suite FROM history WHERE type = 'TestFinished'
    GROUP BY name, test_suite
    HAVING 10 * count(*) FILTER (outcome IS DISTINCT FROM 'Succeeded') > 3 * count(*)
)
SELECT name AS plan_name, preview, confidence, count(test_suite)::INT AS flaky_suites,
    least(greatest(confidence - 10 * flaky_suites, 0), 100) AS adjusted_confidence,
    adjusted_confidence >= 70 AS meets_threshold
FROM plans LEFT JOIN flaky USING (name)
GROUP BY name, preview, confidence
