SELECT preview, e.id AS evidence_id, e.type, e.source, e.resource, e.message
FROM (SELECT preview, unnest(evidence) AS e FROM failure_reports)
WHERE e.id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY preview, e.id ORDER BY e.type DESC, e.source DESC, e.resource DESC, e.message DESC
) = 1
