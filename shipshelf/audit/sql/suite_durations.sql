WITH marks AS (
    SELECT *, lead(type) OVER in_time = 'TestFinished' AS finished,
        if(finished, lead(occurred_at) OVER in_time, NULL) AS finished_at,
        if(finished, lead(outcome) OVER in_time, NULL) AS result
    FROM (SELECT DISTINCT * FROM reconcile_events)
    WHERE type IN ('TestStarted', 'TestFinished') AND correlation_id IS NOT NULL AND test_suite IS NOT NULL
    WINDOW in_time AS (PARTITION BY preview, correlation_id, test_suite ORDER BY occurred_at, event_id)
)
SELECT event_id AS start_event_id, preview, test_suite AS suite, occurred_at AS started_at, finished_at,
    result AS outcome, floor((epoch_us(finished_at) - epoch_us(occurred_at)) / 1e6)::BIGINT AS duration_seconds
FROM marks WHERE type = 'TestStarted'
