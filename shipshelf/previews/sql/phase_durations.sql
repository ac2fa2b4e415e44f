WITH updates AS (
    SELECT DISTINCT deployment_id, resource_version, observed_at, change_type, coalesce(phase, 'Pending') AS phase
    FROM preview_updates
), spans AS (
    SELECT *, phase IS DISTINCT FROM lag(phase) OVER in_time AS entered,
        coalesce(lead(observed_at) OVER in_time, if(change_type = 'DELETED', observed_at, max(observed_at) OVER ()))
            AS ends_at
    FROM updates
    WINDOW in_time AS (PARTITION BY deployment_id ORDER BY observed_at, resource_version)
)
SELECT deployment_id, phase, (sum(epoch_us(ends_at) - epoch_us(observed_at)) // 1000000)::BIGINT AS seconds,
    count(*) FILTER (entered) AS entries, min(observed_at) AS first_entered_at
FROM spans
GROUP BY deployment_id, phase
