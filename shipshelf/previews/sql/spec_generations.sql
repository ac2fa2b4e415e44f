WITH updates AS (
    SELECT DISTINCT deployment_id, preview, resource_version, observed_at, spec.ttl, to_json(spec) AS settings
    FROM preview_updates
), changes AS (
    SELECT *, lag(settings) OVER (PARTITION BY deployment_id ORDER BY observed_at, resource_version) AS earlier
    FROM updates
    QUALIFY settings IS DISTINCT FROM earlier
)
SELECT deployment_id,
    row_number() OVER (PARTITION BY deployment_id ORDER BY observed_at, resource_version) AS generation,
    preview, resource_version, observed_at, coalesce(ttl, '48h') AS ttl,
    [name FOR name IN json_keys(settings) IF json_extract(settings, name) <> json_extract(earlier, name)] AS changed
FROM changes
