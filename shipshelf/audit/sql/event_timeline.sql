SELECT event_id, preview, row_number() OVER in_time AS position, occurred_at,
    floor((epoch_us(occurred_at) - epoch_us(lag(occurred_at) OVER in_time)) / 1e6)::BIGINT AS gap_seconds,
    type, test_suite, outcome, correlation_id
FROM (SELECT DISTINCT * FROM reconcile_events)
WINDOW in_time AS (PARTITION BY preview ORDER BY occurred_at, event_id)
