WITH spans AS (
    SELECT deployment_id, phase, observed_at, first_value(preview) OVER in_time AS preview,
        first_value(created_at) OVER in_time + INTERVAL 15 MINUTE AS deadline,
        coalesce(lead(observed_at) OVER in_time, if(change_type = 'DELETED', observed_at, max(observed_at) OVER ()))
            AS ends_at
    FROM (SELECT DISTINCT * EXCLUDE (spec) FROM preview_updates)
    WINDOW in_time AS (PARTITION BY deployment_id ORDER BY observed_at, resource_version)
)
SELECT deployment_id, preview, deadline, greatest(deadline, min(observed_at)) AS timed_out_at
FROM spans WHERE phase = 'Provisioning' AND ends_at > deadline
GROUP BY deployment_id, preview, deadline
