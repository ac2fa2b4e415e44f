WITH named AS (
    SELECT service, count(DISTINCT trace_id) AS traces
    FROM (SELECT trace_id, unnest(processes).service AS service FROM traces)
    WHERE service IS NOT NULL GROUP BY service
), owned AS (
    SELECT [p.service FOR p IN processes IF p.process_id = s.process_id][1] AS owner, s.start_us
    FROM (SELECT processes, unnest(spans) AS s FROM traces)
)
SELECT service, traces, count(owner) AS spans, min(start_us) AS first_start_us, max(start_us) AS last_start_us
FROM named LEFT JOIN owned ON owner = service
GROUP BY service, traces
