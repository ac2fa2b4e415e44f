WITH listed AS (
    SELECT name, preview, detected_at, coalesce(d.category, 'unknown') AS category,
        coalesce(d.component, 'unknown') AS component, d.severity
    FROM (SELECT *, unnest(diagnoses) AS d FROM failure_reports)
)
SELECT category, component, count(*) AS diagnoses, count(*) FILTER (severity = 'critical') AS critical,
    count(DISTINCT name) AS reports, count(DISTINCT preview) AS previews, max(detected_at) AS last_detected_at
FROM listed
GROUP BY CUBE (category, component)
HAVING count(*) > 0
