WITH plans AS (
    SELECT *, count(*) OVER (PARTITION BY preview) - 1 AS older_plans
    FROM test_resources WHERE kind = 'TestPlan'
    QUALIFY row_number() OVER (PARTITION BY preview ORDER BY created_at DESC, name DESC) = 1
), heads AS (
    SELECT preview, last(head_sha ORDER BY pushed_at, deployment_id) AS head_sha FROM pr_pushes GROUP BY preview
)
SELECT preview, name AS plan_name, commit_sha, head_sha, older_plans,
    CASE
        WHEN commit_sha <> head_sha THEN 'Stale'
        WHEN produced_at IS NULL THEN 'Pending'
        WHEN expires_at < (SELECT max(pushed_at) FROM pr_pushes) THEN 'Expired'
        ELSE 'Current'
    END AS state
FROM plans LEFT JOIN heads USING (preview)
