WITH finishes AS (
    SELECT *, unnest(list_distinct(file_patterns)) AS pattern
    FROM reconcile_events WHERE type = 'TestFinished' AND test_suite IS NOT NULL
), last_words AS (
    SELECT * FROM finishes
    QUALIFY row_number() OVER (PARTITION BY pattern, test_suite, preview ORDER BY occurred_at DESC, event_id DESC) = 1
), kept AS (
    SELECT * FROM last_words
    QUALIFY row_number() OVER (PARTITION BY pattern, test_suite ORDER BY occurred_at DESC, event_id DESC) <= 3
)
SELECT pattern, test_suite AS suite, count(*)::INT AS recent_previews,
    count(*) FILTER (outcome IS DISTINCT FROM 'Succeeded')::INT AS failed_previews, max(occurred_at) AS last_seen_at,
    CASE WHEN failed_previews > 0 THEN -10 WHEN recent_previews = 3 THEN 5 ELSE 0 END AS confidence_delta
FROM kept
GROUP BY pattern, test_suite
