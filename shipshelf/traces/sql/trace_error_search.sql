WITH seen AS (
    SELECT trace_id, list_min([s.start_us FOR s IN spans]) AS start_us, len(spans)::INT AS span_count,
        len([t FOR t IN flatten([s.tags FOR s IN spans]) IF t.key = 'error' AND t.value = 'true']) > 0 AS failing,
        unnest(list_distinct([p.service FOR p IN processes])) AS service
    FROM traces
), recent AS (
    SELECT * FROM seen QUALIFY start_us >= max(start_us) OVER (PARTITION BY service) - 3600000000
)
SELECT service, trace_id, row_number() OVER (PARTITION BY service ORDER BY start_us DESC, trace_id)::INT AS position,
    start_us, span_count
FROM recent WHERE failing
QUALIFY position <= 10
