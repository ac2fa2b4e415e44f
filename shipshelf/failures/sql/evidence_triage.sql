WITH items AS (
    SELECT name AS report_name, e.id AS evidence_id, e.type,
        CASE
            WHEN e.relevance IN ('high', 'medium', 'low') THEN e.relevance
            WHEN regexp_matches(lower(e.message),
                'evicted|pending|notready|traceback|assertionerror|exception|timeout|at limit') THEN 'high'
            WHEN regexp_matches(lower(e.message), 'backoff|back-off|exit code') THEN 'medium'
            ELSE 'low'
        END AS relevance,
        coalesce(e.redacted, false) AS redacted
    FROM (SELECT name, unnest(evidence) AS e, generate_subscripts(evidence, 1) AS place FROM failure_reports)
    WHERE e.id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY name, e.id ORDER BY place) = 1
)
SELECT *, row_number() OVER (
    PARTITION BY report_name ORDER BY list_position(['high', 'medium', 'low'], relevance), evidence_id
)::INT AS position
FROM items
