WITH executions AS (
    SELECT preview, r.suite, name, commit_sha, created_at, bool_or(r.status = 'Failed') AS red,
        row_number() OVER (PARTITION BY preview, r.suite ORDER BY created_at, name) AS turn
    FROM (SELECT *, unnest(results) AS r FROM test_resources WHERE kind = 'TestRun')
    WHERE r.suite IS NOT NULL AND r.status IN ('Succeeded', 'Failed')
    GROUP BY preview, r.suite, name, commit_sha, created_at
), linked AS (
    SELECT *, lag(red, 1, false) OVER history AS was_red, lag(commit_sha) OVER history AS commit_before,
        min(if(red, NULL, turn)) OVER (history ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS green_turn,
        count(*) OVER (PARTITION BY preview, suite) AS turns
    FROM executions
    WINDOW history AS (PARTITION BY preview, suite ORDER BY turn)
)
SELECT b.preview, b.suite, b.name AS broken_run, b.commit_sha AS broken_commit, b.created_at AS broken_at,
    coalesce(green_turn, turns + 1) - b.turn AS red_runs, commit_before AS last_good_commit,
    f.name AS fixed_run, f.commit_sha AS fixed_commit,
    (epoch_us(f.created_at) - epoch_us(b.created_at)) // 1000000 AS repair_seconds
FROM linked b LEFT JOIN executions f ON (f.preview, f.suite) = (b.preview, b.suite) AND f.turn = green_turn
WHERE b.red AND NOT was_red
