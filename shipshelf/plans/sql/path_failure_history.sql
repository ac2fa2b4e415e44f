WITH lines AS (
    SELECT deployment_id, unnest(string_split(numstat, chr(10))) AS line FROM pr_pushes
), paths AS (
    SELECT deployment_id, line, array_to_string(string_split(line, chr(9))[3:], chr(9)) AS path
    FROM lines WHERE regexp_matches(line, '^(\d+|-)\t(\d+|-)\t')
), history AS (
    SELECT DISTINCT event_id, occurred_at, outcome IS DISTINCT FROM 'Succeeded' AS failed,
        unnest(file_patterns) AS pattern
    FROM reconcile_events WHERE type = 'TestFinished'
), matches AS (
    SELECT deployment_id, pattern, count(DISTINCT path) AS matching_paths
    FROM paths JOIN (SELECT DISTINCT pattern FROM history WHERE pattern <> '') ON starts_with(path, pattern)
    GROUP BY deployment_id, pattern
)
SELECT deployment_id, pattern, matching_paths, count(*) AS earlier_runs, count(*) FILTER (failed) AS earlier_failures,
    max(occurred_at) FILTER (failed) AS last_failure_at
FROM matches JOIN pr_pushes USING (deployment_id) JOIN history USING (pattern)
WHERE occurred_at < pushed_at
GROUP BY deployment_id, pattern, matching_paths
