WITH tagged AS (
    SELECT *, [t FOR t IN flatten([p.tags FOR p IN processes]) IF t.value IS NOT NULL] AS origin,
        [t FOR t IN flatten([s.tags FOR s IN spans]) IF t.key = 'error'] AS flags
    FROM traces
)
SELECT trace_id, coalesce(len(spans), 0)::INT AS span_count, coalesce(spans[1].start_us, 0) AS start_us,
    coalesce(spans[1].duration_us, 0) / 1000 AS duration_ms,
    coalesce(len([t FOR t IN flags
        IF t.value <> '' AND concat(t.type, ':', t.value) NOT IN ('bool:false', 'int64:0')]), 0) > 0 AS has_error,
    [t.value FOR t IN origin IF t.key = 'preview.name'][1] AS preview,
    try_cast(regexp_extract([t.value FOR t IN origin IF t.key = 'preview.pr_number'][1], '^\s*[+-]?\d+\s*$') AS BIGINT)
        AS pr_number,
    [t.value FOR t IN origin IF t.key = 'preview.branch'][1] AS branch,
    [t.value FOR t IN origin IF t.key = 'k8s.namespace.name'][1] AS namespace
FROM tagged
