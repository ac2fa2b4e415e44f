WITH tiers(resource_tier, cpu_request, cpu_limit, memory_request, memory_limit) AS (
    VALUES ('small', 100, 250, 128, 256), ('medium', 200, 500, 256, 512), ('large', 500, 2000, 512, 2048)
), live AS (
    SELECT if(spec.resource_tier IN ('small', 'large'), spec.resource_tier, 'medium') AS resource_tier,
        coalesce(spec.replicas, 1) AS replicas
    FROM preview_updates
    QUALIFY row_number() OVER (PARTITION BY deployment_id ORDER BY observed_at DESC, resource_version DESC) = 1
        AND change_type <> 'DELETED'
)
SELECT resource_tier, count(*) AS deployments,
    sum(replicas * cpu_request)::BIGINT AS request_millicores, sum(replicas * cpu_limit)::BIGINT AS limit_millicores,
    sum(replicas * memory_request)::BIGINT AS request_mib, sum(replicas * memory_limit)::BIGINT AS limit_mib
FROM live JOIN tiers USING (resource_tier)
GROUP BY resource_tier
