SELECT preview, type, count(DISTINCT event_id) AS live_events, min(occurred_at) AS oldest_at,
    max(occurred_at) AS newest_at, last(outcome ORDER BY occurred_at, event_id) AS last_outcome
FROM reconcile_events
WHERE epoch_us(occurred_at) >= (SELECT epoch_us(max(occurred_at)) FROM reconcile_events) - 7 * 86400000000
GROUP BY preview, type
