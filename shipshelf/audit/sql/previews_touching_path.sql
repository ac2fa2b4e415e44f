SELECT preview, count(DISTINCT event_id) AS events, count(DISTINCT event_id) FILTER (type = 'Error') AS errors,
    min(occurred_at) AS first_at, max(occurred_at) AS last_at
FROM reconcile_events WHERE list_contains(file_patterns, 'db/migrations/')
GROUP BY preview
