WITH lines AS (
    SELECT deployment_id, unnest(string_split(numstat, chr(10))) AS line FROM pr_pushes
), paths AS (
    SELECT deployment_id, line, array_to_string(string_split(line, chr(9))[3:], chr(9)) AS path
    FROM lines WHERE regexp_matches(line, '^(\d+|-)\t(\d+|-)\t')
), changes AS (
    SELECT deployment_id,
        list(DISTINCT CASE
            WHEN regexp_matches(lower(path), 'migrations/|versions/|alembic/') THEN 'database-migration'
            WHEN regexp_matches(lower(path), '(openapi|swagger)\.(yaml|json)|\.proto') THEN 'api-contract'
            WHEN regexp_matches(lower(path), 'templates/|static/|frontend/|\.(css|js|html|tsx|vue)') THEN 'frontend'
            WHEN regexp_matches(lower(path), 'docs/|\.md|\.rst|(md|rst)$') THEN 'docs'
            WHEN regexp_matches(lower(path), '\.(py|go|java|rb|rs|ts)$') THEN 'backend'
            ELSE 'other'
        END) AS types
    FROM paths GROUP BY deployment_id
), plans AS (
    SELECT deployment_id, preview, head_sha,
        list_filter([
            if(list_contains(types, 'api-contract'), 'contract', NULL),
            if(list_contains(types, 'frontend'), 'e2e', NULL),
            if(list_contains(types, 'database-migration'), 'migration', NULL),
            if(list_has_any(types, ['database-migration', 'api-contract', 'frontend', 'backend']), 'regression', NULL),
            if(types = ['docs'], NULL, 'smoke')
        ], lambda suite: suite IS NOT NULL) AS required,
        [s FOR s IN ['contract', 'e2e', 'migration', 'regression', 'smoke'] IF NOT list_contains(required, s)] AS rest
    FROM pr_pushes LEFT JOIN changes USING (deployment_id)
)
SELECT deployment_id, preview, head_sha, coalesce(array_to_string(required, ','), '') AS must_run,
    coalesce(array_to_string(rest, ','), '') AS can_skip
FROM plans
