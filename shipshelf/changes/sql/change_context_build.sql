WITH lines AS (
    SELECT deployment_id, unnest(string_split(numstat, chr(10))) AS line FROM pr_pushes
), paths AS (
    SELECT deployment_id, line, array_to_string(string_split(line, chr(9))[3:], chr(9)) AS path
    FROM lines WHERE regexp_matches(line, '^(\d+|-)\t(\d+|-)\t')
), files AS (
    SELECT deployment_id, replace(split_part(line, chr(9), 1), '-', '0')::BIGINT AS added,
        replace(split_part(line, chr(9), 2), '-', '0')::BIGINT AS deleted,
        CASE
            WHEN regexp_matches(lower(path), 'migrations/|versions/|alembic/') THEN 'database-migration'
            WHEN regexp_matches(lower(path), '(openapi|swagger)\.(yaml|json)|\.proto') THEN 'api-contract'
            WHEN regexp_matches(lower(path), 'templates/|static/|frontend/|\.(css|js|html|tsx|vue)') THEN 'frontend'
            WHEN regexp_matches(lower(path), 'docs/|\.md|\.rst|(md|rst)$') THEN 'docs'
            WHEN regexp_matches(lower(path), '\.(py|go|java|rb|rs|ts)$') THEN 'backend'
            ELSE 'other'
        END AS type
    FROM paths
), characters AS (
    SELECT deployment_id, unnest(letters) AS letter, generate_subscripts(letters, 1) AS place
    FROM (SELECT *, regexp_extract_all(diff_text, '(?s).') AS letters FROM pr_pushes WHERE strlen(diff_text) > 65536)
), cut AS (
    SELECT deployment_id, string_agg(if(bytes > 65536, chr(65533), letter), '' ORDER BY place) AS head
    FROM (SELECT *, sum(strlen(letter)) OVER (PARTITION BY deployment_id ORDER BY place) AS bytes FROM characters)
    WHERE bytes - strlen(letter) < 65536
    GROUP BY deployment_id
), totals AS (
    SELECT deployment_id, count(type) AS file_count, coalesce(sum(added), 0)::BIGINT AS additions,
        coalesce(sum(deleted), 0)::BIGINT AS deletions,
        coalesce(string_agg(DISTINCT type, ',' ORDER BY type), '') AS types
    FROM pr_pushes LEFT JOIN files USING (deployment_id)
    GROUP BY deployment_id
)
SELECT deployment_id, preview, file_count, additions, deletions, types,
    contains(types, 'database-migration') AS has_database_migration,
    contains(types, 'api-contract') AS has_api_contract,
    contains(types, 'backend') AS has_backend, contains(types, 'frontend') AS has_frontend,
    CASE WHEN regexp_matches(diff_text, '[^\pZ\t-\r\x{85}]')
        THEN coalesce(head || chr(10) || '... (diff truncated)' || chr(10), diff_text) END AS diff_patch
FROM pr_pushes JOIN totals USING (deployment_id) LEFT JOIN cut USING (deployment_id)
