WITH lines AS (
    SELECT DISTINCT *, regexp_replace(line, '^[ \t-\r]+|[ \t-\r]+$', '', 'g')[:5] AS opening
    FROM log_lines WHERE ends_with(job, '-tests')
)
SELECT time_bucket(INTERVAL 5 MINUTE, logged_at) AS window_start, left(job, -6) AS suite,
    count(*) FILTER (opening LIKE 'PASS_') AS passed, count(*) FILTER (opening LIKE 'FAIL_') AS failed
FROM lines WHERE opening IN ('PASS ', 'PASS:', 'FAIL ', 'FAIL:')
GROUP BY ALL
