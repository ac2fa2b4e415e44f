WITH listed AS (
    SELECT name AS run_name, preview, commit_sha, created_at, unnest(results) AS r,
        generate_subscripts(results, 1) AS place
    FROM test_resources WHERE kind = 'TestRun'
), executions AS (
    SELECT r.suite, r.name, r.status, commit_sha,
        lag(r.status) OVER (PARTITION BY r.suite, r.name, preview ORDER BY created_at, run_name, place) AS previous,
        count(DISTINCT r.status) OVER (PARTITION BY r.suite, r.name, commit_sha) = 2 AS mixed
    FROM listed WHERE r.status IN ('Succeeded', 'Failed') AND r.suite IS NOT NULL AND r.name IS NOT NULL
)
SELECT suite, name, count(*) FILTER (status = 'Succeeded') AS passed, count(*) FILTER (status = 'Failed') AS failed,
    count(DISTINCT commit_sha) FILTER (mixed) AS mixed_commits, count(*) FILTER (status <> previous) AS flips,
    CASE
        WHEN failed = 0 THEN 'stable'
        WHEN passed = 0 THEN 'always_fails'
        WHEN mixed_commits > 0 THEN 'flaky'
        ELSE 'commit_dependent'
    END AS verdict
FROM executions
GROUP BY suite, name
