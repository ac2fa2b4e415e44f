SELECT preview, coalesce(outcome, 'Unknown') AS outcome, count(DISTINCT event_id) AS errors,
    count(DISTINCT correlation_id) AS cycles, min(occurred_at) AS first_at, max(occurred_at) AS last_at,
    last(event_id ORDER BY occurred_at, event_id) AS last_event_id
FROM reconcile_events WHERE type = 'Error'
GROUP BY 1, 2
