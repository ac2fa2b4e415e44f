WITH results AS (
    SELECT name, coalesce(r.suite, '') AS suite, r.status = 'Succeeded' AS ok
    FROM (SELECT name, unnest(results) AS r FROM test_resources WHERE kind = 'TestRun')
), scopes(scope, run_name, suite, total, passed) AS (
    SELECT 'run', name, suite, count(*), count(*) FILTER (ok) FROM results GROUP BY name, suite
    UNION ALL SELECT 'suite', NULL, suite, count(*), count(*) FILTER (ok) FROM results GROUP BY suite
    UNION ALL SELECT 'all', NULL, NULL, count(*), count(*) FILTER (ok) FROM results HAVING count(*) > 0
)
SELECT *, passed / total * 100 AS pass_rate FROM scopes
