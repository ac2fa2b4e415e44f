WITH graphs AS (
    SELECT * FROM failure_reports WHERE upper(coalesce(level, '')) IN ('C5', '')
), items AS (
    SELECT DISTINCT name, preview, unnest(evidence).id AS id FROM graphs
), citations AS (
    SELECT DISTINCT name, place, unnest(d.evidence_refs) AS id
    FROM (SELECT name, unnest(diagnoses) AS d, generate_subscripts(diagnoses, 1) AS place FROM graphs)
), edges(report_name, parent, child, relation) AS MATERIALIZED (
    SELECT name, 'pr:' || preview, 'commit:' || commit_sha, 'wasDerivedFrom' FROM graphs WHERE commit_sha IS NOT NULL
    UNION ALL
    SELECT name, coalesce('commit:' || commit_sha, 'pr:' || preview), 'preview:' || preview, 'used' FROM graphs
    UNION ALL
    SELECT name, 'preview:' || preview, 'namespace:preview-' || preview, 'wasGeneratedBy' FROM graphs
    UNION ALL
    SELECT name, 'namespace:preview-' || preview, 'evidence:' || id, 'hadPrimarySource' FROM items WHERE id IS NOT NULL
    UNION ALL
    SELECT name, 'evidence:' || id, 'diagnosis:' || place, 'wasDerivedFrom' FROM items JOIN citations USING (name, id)
)
SELECT * FROM edges
