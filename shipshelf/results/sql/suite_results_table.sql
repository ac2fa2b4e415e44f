WITH lines AS (
    SELECT DISTINCT *, left(job, -6) AS suite, regexp_replace(line, '^[ \t-\r]+|[ \t-\r]+$', '', 'g')[:5] AS opening
    FROM log_lines
    WHERE correlation_id IS NOT NULL AND regexp_full_match(job, '(smoke|migration|contract|regression|e2e)-tests')
), pods AS (
    SELECT preview, correlation_id, suite, count(*) FILTER (opening IN ('PASS ', 'PASS:')) AS passed,
        count(*) FILTER (opening IN ('FAIL ', 'FAIL:')) AS failed, if(failed > 0, 'Failed', 'Succeeded') AS status
    FROM lines
    GROUP BY preview, correlation_id, suite, pod
    QUALIFY row_number() OVER (PARTITION BY preview, correlation_id, suite ORDER BY min(logged_at) DESC, pod DESC) = 1
)
SELECT preview, correlation_id,
    coalesce(max(status) FILTER (suite = 'smoke'), 'Skipped') AS smoke_status,
    coalesce(max(passed) FILTER (suite = 'smoke'), 0) AS smoke_passed,
    coalesce(max(failed) FILTER (suite = 'smoke'), 0) AS smoke_failed,
    coalesce(max(status) FILTER (suite = 'migration'), 'Skipped') AS migration_status,
    coalesce(max(passed) FILTER (suite = 'migration'), 0) AS migration_passed,
    coalesce(max(failed) FILTER (suite = 'migration'), 0) AS migration_failed,
    coalesce(max(status) FILTER (suite = 'contract'), 'Skipped') AS contract_status,
    coalesce(max(passed) FILTER (suite = 'contract'), 0) AS contract_passed,
    coalesce(max(failed) FILTER (suite = 'contract'), 0) AS contract_failed,
    coalesce(max(status) FILTER (suite = 'regression'), 'Skipped') AS regression_status,
    coalesce(max(passed) FILTER (suite = 'regression'), 0) AS regression_passed,
    coalesce(max(failed) FILTER (suite = 'regression'), 0) AS regression_failed,
    coalesce(max(status) FILTER (suite = 'e2e'), 'Skipped') AS e2e_status,
    coalesce(max(passed) FILTER (suite = 'e2e'), 0) AS e2e_passed,
    coalesce(max(failed) FILTER (suite = 'e2e'), 0) AS e2e_failed,
    if(max(failed) > 0, 'Failed', 'Succeeded') AS overall
FROM pods
GROUP BY preview, correlation_id
