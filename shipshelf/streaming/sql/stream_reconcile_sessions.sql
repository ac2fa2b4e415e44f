WITH marked AS (
    SELECT *, epoch_us(occurred_at) - epoch_us(lag(occurred_at) OVER in_time) > 1800000000 AS after_gap
    FROM (SELECT DISTINCT * FROM reconcile_events)
    WINDOW in_time AS (PARTITION BY preview ORDER BY occurred_at, event_id)
), numbered AS (
    SELECT *, count(*) FILTER (after_gap) OVER (PARTITION BY preview ORDER BY occurred_at, event_id) AS burst
    FROM marked
)
SELECT preview, min(occurred_at) AS started_at, max(occurred_at) AS ended_at, count(*) AS events,
    count(*) FILTER (type = 'Error') AS errors, count(*) FILTER (type = 'TestFinished') AS suites_finished
FROM numbered
GROUP BY preview, burst
