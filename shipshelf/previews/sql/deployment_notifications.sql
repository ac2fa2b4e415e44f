WITH states(phase, state) AS (
    VALUES ('Pending', 'queued'), ('Provisioning', 'in_progress'), ('Running', 'success'), ('Failed', 'failure'),
        ('Terminating', 'inactive')
), changes AS (
    SELECT * FROM (SELECT DISTINCT * EXCLUDE (spec) FROM preview_updates) JOIN states USING (phase)
    WINDOW in_time AS (PARTITION BY deployment_id ORDER BY observed_at, resource_version)
    QUALIFY phase IS DISTINCT FROM lag(phase) OVER in_time OR url IS DISTINCT FROM lag(url) OVER in_time
)
SELECT resource_version, deployment_id, preview,
    row_number() OVER (PARTITION BY deployment_id ORDER BY observed_at, resource_version)::INT AS position,
    observed_at, phase, state, url
FROM changes
