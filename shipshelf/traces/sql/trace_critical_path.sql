WITH RECURSIVE taken AS MATERIALIZED (
    SELECT trace_id, s.span_id, s.parent_id, s.operation, s.start_us, s.duration_us
    FROM (SELECT trace_id, unnest(spans) AS s, generate_subscripts(spans, 1) AS place FROM traces)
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
    SELECT trace_id, 0 AS depth, span_id, operation, duration_us FROM roots
    UNION ALL
    SELECT c.trace_id, depth + 1, c.span_id, c.operation, c.duration_us
    FROM path p JOIN last_children c ON c.trace_id = p.trace_id AND c.parent_id = p.span_id
)
SELECT *, duration_us - lead(duration_us, 1, 0) OVER (PARTITION BY trace_id ORDER BY depth) AS own_us FROM path
