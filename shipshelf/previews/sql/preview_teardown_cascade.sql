WITH lasts AS (
    SELECT * FROM preview_updates
    QUALIFY row_number() OVER (PARTITION BY preview, deployment_id ORDER BY observed_at DESC, resource_version DESC) = 1
), times AS (
    SELECT preview, if(bool_and(change_type = 'DELETED'), max(observed_at), NULL) AS deleted_at FROM lasts GROUP BY preview
), records AS (
    SELECT preview, 'resource' AS kind, name AS key FROM test_resources
    UNION SELECT preview, 'event', event_id::TEXT FROM reconcile_events
    UNION SELECT preview, 'line', line_no || ' ' || pod FROM log_lines
    UNION SELECT preview, 'report', name FROM failure_reports
)
SELECT preview, deleted_at,
    count(deleted_at) FILTER (kind = 'resource') AS resources_removed,
    count(deleted_at) FILTER (kind = 'event') AS events_removed,
    count(deleted_at) FILTER (kind = 'line') AS lines_removed,
    count(*) FILTER (kind <> 'report' AND deleted_at IS NULL) AS rows_kept,
    count(*) FILTER (kind = 'report') AS reports_kept
FROM times FULL JOIN records USING (preview)
GROUP BY ALL
