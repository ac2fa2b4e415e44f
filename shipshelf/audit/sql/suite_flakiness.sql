WITH recent AS (
    SELECT * FROM (SELECT DISTINCT * FROM reconcile_events)
    QUALIFY row_number() OVER (PARTITION BY preview ORDER BY occurred_at DESC, event_id DESC) <= 20
)
SELECT preview, test_suite AS suite, count(*) FILTER (outcome = 'Succeeded') AS passed, count(*) - passed AS failed,
    failed / count(*) AS fail_rate, 10 * failed > 3 * count(*) AS flaky
FROM recent WHERE type = 'TestFinished' AND test_suite IS NOT NULL
GROUP BY preview, test_suite
