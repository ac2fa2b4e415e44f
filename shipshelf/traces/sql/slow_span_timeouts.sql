WITH spans AS (
    SELECT trace_id, unnest(spans) AS s, generate_subscripts(spans, 1)::INT AS position,
        [t.value FOR t IN flatten([p.tags FOR p IN processes]) IF t.key = 'preview.name' AND t.value IS NOT NULL][1]
            AS preview
    FROM traces
), timeouts AS (
    SELECT DISTINCT * FROM log_lines WHERE line ILIKE '%timeout%' OR line ILIKE '%timed out%'
)
SELECT trace_id, position, preview, s.operation, s.duration_us, count(*) AS timeout_lines,
    min(logged_at) AS first_logged_at
FROM spans JOIN timeouts USING (preview)
WHERE s.duration_us >= 5000000 AND epoch_us(logged_at) BETWEEN s.start_us AND s.start_us + s.duration_us + 30000000
GROUP BY ALL
