WITH runs AS (
    SELECT name, preview, coalesce(results, []) AS listed, len(listed) AS total,
        len([r FOR r IN listed IF r.status = 'Succeeded'])::INT AS passed,
        len([r FOR r IN listed IF r.status = 'Failed'])::INT AS failed,
        len([r FOR r IN listed IF r.status = 'Skipped'])::INT AS skipped,
        len([r FOR r IN listed IF r.status = 'Pending']) AS pending,
        (total - passed - failed - skipped)::INT AS unfinished
    FROM test_resources WHERE kind = 'TestRun'
), slowest AS (
    SELECT name, last(r ORDER BY r.duration_seconds, place) AS slow
    FROM (SELECT name, unnest(listed) AS r, generate_subscripts(listed, 1) AS place FROM runs)
    WHERE r.duration_seconds IS NOT NULL
    GROUP BY name
)
SELECT name AS run_name, preview,
    CASE
        WHEN pending = total THEN 'Pending'
        WHEN unfinished > 0 THEN 'Running'
        WHEN failed = 0 THEN 'Succeeded'
        WHEN passed = 0 THEN 'Failed'
        ELSE 'PartiallyFailed'
    END AS phase,
    passed, failed, skipped, unfinished,
    slow.suite AS slowest_suite, slow.name AS slowest_name, slow.duration_seconds AS slowest_seconds
FROM runs LEFT JOIN slowest USING (name)
