WITH paths AS (
    SELECT deployment_id, lower(array_to_string(string_split(line, chr(9))[3:], chr(9))) AS path
    FROM (SELECT deployment_id, unnest(string_split(numstat, chr(10))) AS line FROM pr_pushes)
    WHERE regexp_matches(line, '^(\d+|-)\t(\d+|-)\t')
), signs AS (
    SELECT deployment_id,
        CASE
            WHEN regexp_matches(path, 'migrations/|versions/|alembic/') THEN 'migration'
            WHEN regexp_matches(path, '(openapi|swagger)\.(yaml|json)|\.proto') THEN 'api'
            WHEN regexp_matches(path, 'templates/|static/|frontend/|\.(css|js|html|tsx|vue)') THEN 'code'
            WHEN regexp_matches(path, 'docs/|\.md|\.rst|(md|rst)$') THEN NULL
            WHEN regexp_matches(path, '\.(py|go|java|rb|rs|ts)$') THEN 'code'
        END AS sign
    FROM paths
    UNION ALL
    SELECT deployment_id, 'api'
    FROM (SELECT deployment_id, unnest(string_split(diff_text, chr(10))) AS line FROM pr_pushes)
    WHERE regexp_matches(line, '^[+-][ \t]*@app\.route\(["''][^"'']+["'']')
)
SELECT deployment_id, preview, count(*) FILTER (sign = 'migration') > 0 AS requires_test_data,
    count(*) FILTER (sign = 'api') > 0 AS requires_contract_tests, count(sign) > 0 AS requires_regression_tests
FROM pr_pushes LEFT JOIN signs USING (deployment_id)
GROUP BY deployment_id, preview
