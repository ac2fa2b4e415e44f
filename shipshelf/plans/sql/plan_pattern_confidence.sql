WITH plans AS (
    SELECT name AS plan_name, * FROM test_resources WHERE kind = 'TestPlan' AND confidence IS NOT NULL
), listed AS (
    SELECT *, unnest(file_patterns) AS pattern FROM reconcile_events
), asked AS (
    SELECT DISTINCT plan_name, created_at, pattern FROM plans JOIN listed USING (correlation_id) WHERE pattern IS NOT NULL
), last_words AS (
    SELECT plan_name, pattern, occurred_at, event_id, type = 'Error' OR outcome IS DISTINCT FROM 'Succeeded' AS failed
    FROM asked JOIN listed USING (pattern)
    WHERE type IN ('TestFinished', 'Error') AND occurred_at < created_at
    QUALIFY row_number() OVER (PARTITION BY plan_name, pattern, preview ORDER BY occurred_at DESC, event_id DESC) = 1
), kept AS (
    SELECT * FROM last_words
    QUALIFY row_number() OVER (PARTITION BY plan_name, pattern ORDER BY occurred_at DESC, event_id DESC) <= 3
), judged AS (
    SELECT plan_name, pattern, bool_or(failed) AS failing, count(*) FILTER (NOT failed) = 3 AS is_stable
    FROM asked LEFT JOIN kept USING (plan_name, pattern) GROUP BY ALL
), counted AS (
    SELECT plan_name, preview, confidence, count(pattern)::INT AS patterns,
        (count(*) FILTER (failing))::INT AS failing_patterns, (count(*) FILTER (is_stable))::INT AS stable_patterns
    FROM plans LEFT JOIN judged USING (plan_name) GROUP BY ALL
)
SELECT *,
    CASE WHEN failing_patterns > 0 THEN -10 WHEN patterns > 0 AND stable_patterns = patterns THEN 5 ELSE 0 END
        AS confidence_delta,
    least(100, greatest(0, confidence::BIGINT + confidence_delta))::INT AS adjusted_confidence,
    adjusted_confidence >= 70 AS meets_threshold
FROM counted
