WITH stored(table_name, at_us, days) AS (
    SELECT 'reconcile_events', epoch_us(occurred_at), 7 FROM (SELECT DISTINCT * FROM reconcile_events)
    UNION ALL
    SELECT 'failure_reports', epoch_us(detected_at), 30 FROM failure_reports
)
SELECT table_name, make_timestamp(at_us)::DATE AS day, count(*) FILTER (NOT expired) AS kept,
    count(*) FILTER (expired) AS purged
FROM (SELECT *, max(at_us) OVER () - at_us > days * 86400000000 AS expired FROM stored)
GROUP BY table_name, day
