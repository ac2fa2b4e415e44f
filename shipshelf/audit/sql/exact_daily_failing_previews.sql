WITH failures AS (
    SELECT DISTINCT make_timestamp(epoch_us(occurred_at))::DATE AS day, test_suite AS suite, preview
    FROM reconcile_events
    WHERE type = 'TestFinished' AND test_suite IS NOT NULL AND outcome IS DISTINCT FROM 'Succeeded'
)
SELECT day, suite, count(*) AS previews_day,
    (SELECT count(DISTINCT preview) FROM failures w WHERE w.suite = f.suite AND w.day BETWEEN f.day - 6 AND f.day)
        AS previews_week
FROM failures f
GROUP BY day, suite
