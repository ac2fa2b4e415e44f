WITH requested AS (
    SELECT deployment_id, first(spec ORDER BY observed_at, resource_version) AS s
    FROM preview_updates GROUP BY deployment_id
)
SELECT deployment_id, coalesce(s.resource_tier, 'medium') AS resource_tier, coalesce(s.replicas, 1) AS replicas,
    coalesce(s.ttl, '48h') AS ttl, resource_tier = 'large' OR coalesce(s.requires_approval, false) AS requires_approval,
    CASE
        WHEN s.enrichment.enabled IS NOT TRUE THEN false
        WHEN s.enrichment.data_enabled IS NULL THEN s.enrichment.data_needed IS NOT FALSE
        ELSE s.enrichment.data_enabled
    END AS data_enabled,
    s.enrichment.enabled IS TRUE AND s.enrichment.tests_enabled IS NOT FALSE AS tests_enabled,
    concat_ws(',',
        CASE WHEN NOT regexp_full_match(ttl, '\d+[hm]') THEN 'ttl' END,
        CASE WHEN replicas NOT BETWEEN 1 AND 5 THEN 'replicas' END,
        CASE WHEN s.migration.enabled AND coalesce(len(s.migration.command), 0) = 0 THEN 'migration' END,
        CASE WHEN s.data_load.enabled AND coalesce(len(s.data_load.command), 0) = 0 THEN 'data_load' END,
        CASE WHEN s.telemetry.enabled AND (coalesce(s.telemetry.language, '') = ''
            OR s.telemetry.language = 'go' AND coalesce(s.telemetry.go_target, '') = '') THEN 'telemetry' END,
        CASE WHEN s.code_host.enabled
            AND (s.code_host.owner <> '' AND s.code_host.repo <> '' AND s.code_host.token_ref <> '') IS NOT TRUE
            THEN 'code_host' END
    ) AS errors,
    errors = '' AS admitted, replicas > 3 AS warning
FROM requested
