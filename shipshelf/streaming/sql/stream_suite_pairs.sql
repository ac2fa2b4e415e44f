WITH starts AS (SELECT DISTINCT * FROM reconcile_events WHERE type = 'TestStarted'),
finishes AS (SELECT DISTINCT * FROM reconcile_events WHERE type = 'TestFinished')
SELECT s.event_id AS start_event_id, f.event_id AS finish_event_id, s.preview, s.test_suite AS suite, f.outcome,
    (epoch_us(f.occurred_at) - epoch_us(s.occurred_at)) // 1000000 AS duration_seconds, f.event_id IS NULL AS overdue
FROM starts s
LEFT JOIN finishes f ON f.preview = s.preview AND f.correlation_id = s.correlation_id AND f.test_suite = s.test_suite
    AND epoch_us(f.occurred_at) - epoch_us(s.occurred_at) BETWEEN 0 AND 300000000
