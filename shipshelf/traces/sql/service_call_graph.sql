WITH services AS (
    SELECT trace_id, p.process_id, p.service
    FROM (SELECT trace_id, unnest(processes) AS p, generate_subscripts(processes, 1) AS place FROM traces)
    QUALIFY row_number() OVER (PARTITION BY trace_id, p.process_id ORDER BY place) = 1
), listed AS (
    SELECT trace_id, s.*, place
    FROM (SELECT trace_id, unnest(spans) AS s, generate_subscripts(spans, 1) AS place FROM traces)
), taken AS (
    SELECT listed.*, coalesce(service, '?') AS service
    FROM listed LEFT JOIN services USING (trace_id, process_id)
    WHERE span_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY trace_id, span_id ORDER BY place) = 1
)
SELECT parent.service AS caller, child.service AS callee, count(*) AS calls,
    count(*) FILTER (len([t FOR t IN child.tags IF t.key = 'error' AND t.value = 'true']) > 0) AS failed_calls,
    count(DISTINCT child.trace_id) AS traces, sum(child.duration_us)::BIGINT AS total_us, max(child.duration_us) AS max_us
FROM taken child JOIN taken parent ON parent.trace_id = child.trace_id AND parent.span_id = child.parent_id
WHERE parent.service <> child.service
GROUP BY ALL
