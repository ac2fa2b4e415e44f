WITH pages AS (
    SELECT deployment_id, try_cast(unnest(file_pages) AS JSON) AS page FROM pr_pushes
), names AS (
    SELECT DISTINCT deployment_id, unnest(page ->> '$[*].filename') AS name FROM pages WHERE json_type(page) = 'ARRAY'
), files AS (
    SELECT deployment_id,
        CASE
            WHEN regexp_matches(name, 'migrations/|\.sql$') THEN 'migration'
            WHEN regexp_matches(name, '(openapi\.ya?ml|\.proto)$') THEN 'contract'
            WHEN regexp_matches(name, '\.(py|go|java)$') OR (name LIKE '%.ts' AND name LIKE '%src/%') THEN 'backend'
            WHEN regexp_matches(name, 'web/|frontend/|\.(tsx|css|html)$') THEN 'frontend'
            WHEN regexp_matches(name, 'k8s/|charts/|Dockerfile|workflows/') THEN 'infrastructure'
            WHEN regexp_matches(name, 'docs/|\.md$') THEN 'docs'
            ELSE 'other'
        END AS type
    FROM names WHERE name IS NOT NULL
), pushes AS (
    SELECT deployment_id, [c FOR c IN comments IF starts_with(c.body, '## 🔍 PR Diff Analysis')] AS earlier
    FROM pr_pushes
)
SELECT deployment_id,
    count(*) FILTER (type = 'migration') AS migration_files, count(*) FILTER (type = 'contract') AS contract_files,
    count(*) FILTER (type = 'backend') AS backend_files, count(*) FILTER (type = 'frontend') AS frontend_files,
    count(*) FILTER (type = 'infrastructure') AS infrastructure_files, count(*) FILTER (type = 'docs') AS docs_files,
    count(*) FILTER (type = 'other') AS other_files,
    earlier[1].id AS comment_id, if(len(earlier) > 0, 'update', 'post') AS action
FROM pushes LEFT JOIN files USING (deployment_id)
GROUP BY deployment_id, earlier
