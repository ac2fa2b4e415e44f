SELECT deployment_id, preview, resource_version, observed_at, phase, url, spec.ttl, spec.resource_tier
FROM preview_updates
QUALIFY row_number() OVER (PARTITION BY deployment_id ORDER BY observed_at DESC, resource_version DESC) = 1
    AND change_type <> 'DELETED'
