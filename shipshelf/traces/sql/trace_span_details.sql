WITH spans AS (
    SELECT trace_id, processes, unnest(spans) AS s, generate_subscripts(spans, 1)::INT AS position FROM traces
), valued AS (
    SELECT *, [
        {key: t.key,
            value: if(t.value <> '' AND concat(t.type, ':', t.value) NOT IN ('bool:false', 'int64:0'), t.value, NULL)}
        FOR t IN s.tags] AS set_tags
    FROM spans
)
SELECT trace_id, position, s.span_id,
    coalesce([p.service FOR p IN processes IF p.process_id = s.process_id][1], '?') AS service,
    coalesce(s.operation, '?') AS operation, coalesce(s.duration_us, 0) / 1000 AS duration_ms,
    [t.value FOR t IN set_tags IF t.key = 'error'][-1] IS NOT NULL AS is_error,
    [t.value FOR t IN set_tags IF t.key = 'http.status_code'][-1] AS http_status,
    coalesce([f.value FOR f IN flatten([l.fields FOR l IN s.logs])
        IF f.key IN ('message', 'error', 'event') AND f.value IS NOT NULL], []) AS log_values
FROM valued
