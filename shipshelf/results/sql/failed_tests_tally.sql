SELECT concat(r.suite, ': ', r.name) AS label, count(*) AS failures, count(DISTINCT name) AS runs,
    count(DISTINCT preview) AS previews, max(created_at) AS last_failed_at
FROM (SELECT *, unnest(results) AS r FROM test_resources WHERE kind = 'TestRun')
WHERE r.status = 'Failed'
GROUP BY label
