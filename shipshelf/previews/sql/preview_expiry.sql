WITH live AS (
    SELECT deployment_id, preview, phase, created_at, coalesce(spec.ttl, '48h') AS ttl,
        max(observed_at) OVER () AS latest,
        min(observed_at) FILTER (phase = 'Provisioning') OVER (PARTITION BY deployment_id) AS provisioned_at
    FROM preview_updates
    QUALIFY row_number() OVER (PARTITION BY deployment_id ORDER BY observed_at DESC, resource_version DESC) = 1
        AND change_type <> 'DELETED'
)
SELECT deployment_id, preview, phase, ttl, regexp_full_match(ttl, '\d{1,6}[hm]') AS ttl_valid,
    CASE WHEN ttl_valid THEN provisioned_at + to_minutes(try_cast(left(ttl, -1) AS BIGINT) * if(ttl[-1] = 'h', 60, 1))
        END AS expires_at,
    coalesce(expires_at < latest, false) AS expired,
    if(expired, 0, (epoch_us(expires_at) - epoch_us(latest)) // 1000000) AS remaining_seconds,
    coalesce(phase = 'Provisioning', false) AND latest > created_at + INTERVAL 15 MINUTE AS stuck
FROM live
