WITH lines AS (
    SELECT deployment_id, unnest(string_split(numstat, chr(10))) AS line,
        generate_subscripts(string_split(numstat, chr(10)), 1)::INT AS line_no
    FROM pr_pushes
), files AS (
    SELECT *, string_split(line, chr(9)) AS cells, array_to_string(cells[3:], chr(9)) AS path
    FROM lines WHERE regexp_matches(line, '^(\d+|-)\t(\d+|-)\t')
)
SELECT deployment_id, line_no, path, replace(cells[1], '-', '0')::BIGINT AS additions,
    replace(cells[2], '-', '0')::BIGINT AS deletions, '-' IN (cells[1], cells[2]) AS is_binary,
    CASE
        WHEN regexp_matches(lower(path), 'migrations/|versions/|alembic/') THEN 'database-migration'
        WHEN regexp_matches(lower(path), '(openapi|swagger)\.(yaml|json)|\.proto') THEN 'api-contract'
        WHEN regexp_matches(lower(path), 'templates/|static/|frontend/|\.(css|js|html|tsx|vue)') THEN 'frontend'
        WHEN regexp_matches(lower(path), 'docs/|\.md|\.rst|(md|rst)$') THEN 'docs'
        WHEN regexp_matches(lower(path), '\.(py|go|java|rb|rs|ts)$') THEN 'backend'
        ELSE 'other'
    END AS type
FROM files
