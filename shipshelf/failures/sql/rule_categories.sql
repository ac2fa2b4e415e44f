WITH rules(priority, category, sign, pattern, types, signs_needed) AS (
    VALUES (1, 'infrastructure', 1, 'evicted|notready|oomkilled', NULL, 1),
        (2, 'database', 1, 'deadlock|foreign key|relation|column', NULL, 1),
        (3, 'configuration', 1, 'not set|configmap', NULL, 1),
        (4, 'observability', 1, 'slow', ['TraceSpan'], 2),
        (4, 'observability', 2, 'timeout', ['PodLog', 'JobLog'], 2),
        (5, 'application', 1, 'traceback|exception|assertionerror', NULL, 1),
        (6, 'test-reliability', 1, 'flaky|retry', NULL, 1)
), winners AS (
    SELECT name, category, list_sort(list_distinct(list(e.id))) AS cited
    FROM (SELECT name, unnest(evidence) AS e FROM failure_reports)
    JOIN rules ON regexp_matches(lower(e.message), pattern) AND (types IS NULL OR list_contains(types, e.type))
    GROUP BY name, priority, category, signs_needed
    HAVING count(DISTINCT sign) = signs_needed
    QUALIFY priority = min(priority) OVER (PARTITION BY name)
)
SELECT name AS report_name, coalesce(category, 'unknown') AS category, coalesce(cited, []) AS evidence_refs
FROM failure_reports LEFT JOIN winners USING (name)
