WITH lines AS (
    SELECT deployment_id, coalesce(contains(lower(numstat), 'openapi.'), false) AS spec_touched,
        unnest(string_split(diff_text, chr(10))) AS line
    FROM pr_pushes
), routes AS (
    SELECT *, regexp_extract(line, '^[+-][ \t]*@app\.route\(["'']([^"'']+)["'']', 1) AS route FROM lines
)
SELECT deployment_id, route, count(*) FILTER (line[1] = '+') AS added_lines,
    count(*) FILTER (line[1] = '-') AS removed_lines,
    CASE WHEN removed_lines = 0 THEN 'added' WHEN added_lines = 0 THEN 'removed' ELSE 'edited' END AS change,
    spec_touched
FROM routes WHERE route <> ''
GROUP BY deployment_id, route, spec_touched
