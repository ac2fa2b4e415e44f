WITH listed AS (
    SELECT name, list_distinct([e.id FOR e IN coalesce(evidence, [])]) AS known, unnest(diagnoses) AS d,
        generate_subscripts(diagnoses, 1)::INT AS position
    FROM failure_reports
)
SELECT name AS report_name, position, coalesce(d.mode, 'grounded') AS mode,
    [id FOR id IN cited IF d.mode = 'freeform' OR list_contains(known, id)] AS kept_refs,
    [id FOR id IN cited IF NOT list_contains(known, id)] AS unknown_refs,
    len(cited) > 0 AND len(unknown_refs) = 0 AS grounded
FROM (SELECT *, list_sort(list_distinct(coalesce(d.evidence_refs, []))) AS cited FROM listed)
