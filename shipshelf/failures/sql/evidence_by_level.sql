WITH levels(level, types) AS (
    VALUES ('C1', ['PodLog', 'JobLog']), ('C2', ['PodLog', 'JobLog', 'KubernetesEvent']),
        ('C3', ['PodLog', 'JobLog', 'KubernetesEvent', 'TestResult']), ('C4', NULL), ('C5', NULL)
), reports AS (
    SELECT name, coalesce(evidence, []) AS items, upper(coalesce(nullif(level, ''), 'C5')) AS captured,
        captured IN ('C1', 'C2', 'C3', 'C4', 'C5') AS is_valid
    FROM failure_reports
)
SELECT name AS report_name, level,
    list_sort(list_distinct([e.id FOR e IN items IF types IS NULL OR list_contains(types, e.type)])) AS evidence_ids,
    len(evidence_ids)::INT AS item_count, level = 'C5' AS has_graph
FROM reports JOIN levels ON level <= captured WHERE is_valid
UNION ALL
SELECT name, 'invalid', [], 0, false FROM reports WHERE NOT is_valid
