WITH live AS (
    SELECT *, coalesce(spec.ttl, '48h') AS ttl,
        min(observed_at) FILTER (phase = 'Provisioning') OVER (PARTITION BY deployment_id) AS provisioned_at
    FROM preview_updates
    QUALIFY row_number() OVER (PARTITION BY deployment_id ORDER BY observed_at DESC, resource_version DESC) = 1
        AND change_type <> 'DELETED'
), runs AS (
    SELECT correlation_id, name AS run_name, [r.status FOR r IN coalesce(results, [])] AS statuses
    FROM test_resources WHERE kind = 'TestRun'
    QUALIFY row_number() OVER (PARTITION BY correlation_id ORDER BY created_at DESC, name DESC) = 1
), counted AS (
    SELECT *, len([s FOR s IN statuses IF s = 'Succeeded'])::INT AS passed,
        len([s FOR s IN statuses IF s = 'Failed'])::INT AS failed,
        len([s FOR s IN statuses IF s = 'Skipped']) AS skipped, len([s FOR s IN statuses IF s = 'Pending']) AS pending
    FROM runs
)
SELECT deployment_id, live.preview, pr_number, try_cast(pr_json AS JSON) ->> '$.head.ref' AS branch, phase, url,
    coalesce(spec.resource_tier, 'medium') AS resource_tier,
    CASE WHEN regexp_full_match(ttl, '\d{1,6}[hm]')
        THEN provisioned_at + to_minutes(try_cast(left(ttl, -1) AS BIGINT) * if(ttl[-1] = 'h', 60, 1))
    END AS expires_at,
    run_name,
    CASE
        WHEN run_name IS NULL THEN NULL
        WHEN pending = len(statuses) THEN 'Pending'
        WHEN passed + failed + skipped < len(statuses) THEN 'Running'
        WHEN failed = 0 THEN 'Succeeded'
        WHEN passed = 0 THEN 'Failed'
        ELSE 'PartiallyFailed'
    END AS test_phase,
    passed, failed
FROM live LEFT JOIN pr_pushes USING (deployment_id) LEFT JOIN counted USING (correlation_id)
