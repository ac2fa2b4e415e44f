WITH listed AS (
    SELECT true_category, true_component, list_distinct([e.id FOR e IN coalesce(evidence, [])]) AS known,
        unnest(diagnoses) AS d
    FROM failure_reports WHERE true_category IS NOT NULL
), totals AS (
    SELECT coalesce(d.engine, 'rule') AS engine, coalesce(d.mode, 'grounded') AS mode,
        upper(coalesce(nullif(d.level, ''), 'C5')) AS level, count(*) AS diagnoses,
        count(*) FILTER (d.category = true_category) AS category_hits,
        count(*) FILTER (d.category = true_category AND d.component = true_component) AS full_hits,
        count(*) FILTER (len(cited) = 0 OR NOT list_has_all(known, cited)) AS ungrounded
    FROM (SELECT *, list_distinct(coalesce(d.evidence_refs, [])) AS cited FROM listed)
    GROUP BY ALL
)
SELECT *, category_hits / diagnoses AS accuracy, ungrounded / diagnoses AS ungrounded_rate FROM totals
