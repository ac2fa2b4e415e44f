SELECT preview, occurred_at, event_id, type, test_suite, outcome,
    row_number() OVER (PARTITION BY preview ORDER BY occurred_at DESC, event_id DESC)::INT AS position
FROM (SELECT DISTINCT * FROM reconcile_events)
QUALIFY position <= 20
