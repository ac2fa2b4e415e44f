WITH RECURSIVE failures AS (
    SELECT preview, epoch_us(max(occurred_at)) AS failed_us
    FROM reconcile_events WHERE type = 'Error' AND correlation_id IS NOT NULL GROUP BY preview
), listed AS (
    SELECT trace_id, unnest(spans) AS s, generate_subscripts(spans, 1) AS place,
        [t.value FOR t IN flatten([p.tags FOR p IN processes]) IF t.key = 'preview.name' AND t.value IS NOT NULL][1]
            AS preview
    FROM traces
), taken AS MATERIALIZED (
    SELECT trace_id, preview, s.* FROM listed
    WHERE s.span_id IS NOT NULL AND s.start_us IS NOT NULL AND s.duration_us IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY trace_id, s.span_id ORDER BY place) = 1
), roots AS (
    SELECT * FROM taken t
    WHERE NOT EXISTS (SELECT 1 FROM taken p WHERE p.trace_id = t.trace_id AND p.span_id = t.parent_id)
    QUALIFY row_number() OVER (PARTITION BY trace_id ORDER BY start_us, span_id) = 1
), last_children AS MATERIALIZED (
    SELECT * FROM taken
    QUALIFY row_number() OVER (PARTITION BY trace_id, parent_id ORDER BY start_us + duration_us DESC, span_id) = 1
), path AS (
    SELECT trace_id, span_id, true AS critical FROM roots
    UNION ALL
    SELECT c.trace_id, c.span_id, true
    FROM path p JOIN last_children c ON c.trace_id = p.trace_id AND c.parent_id = p.span_id
)
SELECT preview || '-failure' AS report_name, trace_id, span_id,
    CASE WHEN duration_us >= 5000000 THEN 'slow'
        WHEN len([t FOR t IN tags IF t.key = 'error' AND t.value = 'true']) > 0 THEN 'exception'
        WHEN critical THEN 'critical_path' END AS reason,
    operation, duration_us
FROM taken JOIN failures USING (preview) LEFT JOIN path USING (trace_id, span_id)
WHERE start_us BETWEEN failed_us - 3600000000 AND failed_us AND reason IS NOT NULL
