WITH plans AS (
    SELECT name, preview, can_skip,
        list_distinct([t.suite FOR t IN coalesce(must_run, [])]) AS must,
        list_distinct([t.suite FOR t IN coalesce(should_run, [])]) AS should,
        list_distinct([t.suite FOR t IN coalesce(can_skip, [])]) AS skippable
    FROM test_resources WHERE kind = 'TestPlan' AND produced_at IS NOT NULL AND confidence >= 70
), entries AS (
    SELECT *, unnest(can_skip) AS entry, generate_subscripts(can_skip, 1) AS place
    FROM plans WHERE NOT list_has_any(must, skippable)
), skips AS (
    SELECT preview, entry.suite, coalesce(first(entry.reason ORDER BY place), '') AS reason
    FROM entries WHERE NOT list_contains(should, entry.suite) AND entry.suite IS NOT NULL
    GROUP BY name, preview, entry.suite
), costs AS (
    SELECT r.suite, sum(coalesce(r.duration_seconds, 0)) / count(DISTINCT name) AS mean_seconds
    FROM (SELECT name, unnest(results) AS r FROM test_resources WHERE kind = 'TestRun')
    WHERE r.status IN ('Succeeded', 'Failed')
    GROUP BY r.suite
)
SELECT preview, suite, reason, count(*) AS skips, count(*) * any_value(mean_seconds) AS saved_seconds
FROM skips LEFT JOIN costs USING (suite)
GROUP BY preview, suite, reason
