WITH updates AS (
    SELECT deployment_id, phase, first(preview) OVER history AS preview,
        first(correlation_id) OVER history AS correlation_id,
        first(created_at) OVER history + INTERVAL 15 MINUTES AS deadline,
        coalesce(lead(observed_at) OVER history, if(change_type = 'DELETED', observed_at, max(observed_at) OVER ()))
            AS ends_at
    FROM preview_updates
    WINDOW history AS (PARTITION BY deployment_id ORDER BY observed_at, resource_version)
), failed AS (
    SELECT deployment_id, preview, correlation_id,
        CASE WHEN bool_or(phase = 'Provisioning' AND ends_at > deadline) THEN 'ProvisioningTimeout'
            WHEN bool_or(phase = 'Failed') THEN 'Failed' END AS reason
    FROM updates GROUP BY ALL
), entries AS (
    SELECT preview, correlation_id, job AS origin, logged_at AS seen_at, pod, line_no AS number, line AS text FROM log_lines
    UNION
    SELECT preview, correlation_id, NULL, occurred_at, '', event_id, message FROM reconcile_events WHERE type = 'Error'
), cleaned AS (
    SELECT * REPLACE (regexp_replace(
        regexp_replace(text, '(://[^ \t-\r/@:]+:)[^ \t-\r/@]+@', '\1[REDACTED]@', 'g'),
        '(password=|token=|secret=|Bearer )[^ \t-\r]+', '\1[REDACTED]', 'gi'
    ) AS text)
    FROM entries WHERE text IS NOT NULL
)
SELECT deployment_id, preview, reason,
    coalesce(list(text ORDER BY seen_at, pod, number) FILTER (origin = 'backend'), [])[-30:] AS pod_logs,
    coalesce(list(text ORDER BY seen_at, pod, number) FILTER (origin = 'db-migrate'), []) AS migration_logs,
    coalesce(list(text ORDER BY seen_at, number) FILTER (origin IS NULL AND text IS NOT NULL), []) AS errors
FROM failed LEFT JOIN cleaned USING (preview, correlation_id)
WHERE reason IS NOT NULL
GROUP BY ALL
