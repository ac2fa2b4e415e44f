WITH deployments AS (
    SELECT first(spec ORDER BY observed_at, resource_version) FILTER (phase = 'Provisioning') AS s,
        make_timestamp(epoch_us(min(observed_at) FILTER (phase = 'Provisioning'))) AS since,
        make_timestamp(epoch_us(min(observed_at) FILTER (change_type = 'DELETED'))) AS ends_at
    FROM preview_updates GROUP BY deployment_id
), holds AS (
    SELECT since, coalesce(ends_at, 'infinity') AS ends_at,
        coalesce(s.replicas, 1) * CASE s.resource_tier WHEN 'small' THEN 250 WHEN 'large' THEN 2000 ELSE 500 END AS cpu,
        coalesce(s.replicas, 1) * CASE s.resource_tier WHEN 'small' THEN 256 WHEN 'large' THEN 2048 ELSE 512 END AS mib
    FROM deployments WHERE since < coalesce(ends_at, 'infinity')
), instants AS (
    SELECT DISTINCT unnest([since, ends_at, since::DATE::TIMESTAMP]) AS instant FROM holds
), levels AS (
    SELECT instant::DATE AS day, count(since) AS held, coalesce(sum(cpu), 0) AS cpu, coalesce(sum(mib), 0) AS mib
    FROM instants LEFT JOIN holds ON since <= instant AND instant < ends_at
    GROUP BY instant
)
SELECT day, started, max(held) AS peak_deployments, max(cpu)::BIGINT AS peak_millicores, max(mib)::BIGINT AS peak_mib
FROM levels JOIN (SELECT since::DATE AS day, count(*) AS started FROM holds GROUP BY day) USING (day)
GROUP BY day, started
