WITH failures AS (
    SELECT preview, correlation_id, file_patterns AS patterns
    FROM reconcile_events WHERE type = 'Error' AND correlation_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY preview ORDER BY occurred_at DESC, event_id DESC) = 1
), updates AS (
    SELECT * FROM preview_updates JOIN failures USING (preview, correlation_id)
), items(preview, type, resource, original) AS (
    SELECT preview, 'ReconcileEvent', type, message FROM reconcile_events JOIN failures USING (preview, correlation_id)
    UNION ALL
    SELECT preview, if(job = 'backend', 'PodLog', 'JobLog'), pod, line
    FROM log_lines JOIN failures USING (preview, correlation_id)
    QUALIFY dense_rank() OVER (PARTITION BY preview, pod ORDER BY line_no DESC) <= 100
    UNION ALL
    SELECT preview, 'TestResult', r.suite, r.name
    FROM (SELECT preview, unnest(results) AS r FROM test_resources JOIN failures USING (preview, correlation_id))
    WHERE r.status = 'Failed'
    UNION ALL
    SELECT preview, 'PreviewCondition', preview, phase FROM updates
    UNION ALL
    SELECT updates.preview, 'GitDiff', head_sha, diff_text FROM updates JOIN pr_pushes USING (deployment_id)
    UNION ALL
    SELECT preview, 'ChangedFile', unnest(patterns), unnest(patterns) FROM failures
), cleaned AS (
    SELECT *,
        regexp_replace(
            regexp_replace(original, '(://[^ \t-\r/@:]+:)[^ \t-\r/@]+@', '\1[REDACTED]@', 'g'),
            '(password=|token=|secret=|Bearer )[^ \t-\r]+', '\1[REDACTED]', 'gi'
        ) AS message
    FROM items WHERE original IS NOT NULL
)
SELECT preview || '-failure' AS report_name, type, resource, message, bool_or(message <> original) AS redacted
FROM cleaned
GROUP BY ALL
