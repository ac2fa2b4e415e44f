WITH lines AS (
    SELECT DISTINCT pod, line_no, preview, logged_at, left(job, -6) AS suite,
        regexp_replace(line, '^[ \t-\r]+|[ \t-\r]+$', '', 'g') AS text
    FROM log_lines WHERE ends_with(job, '-tests')
), checks AS (
    SELECT *, ltrim(text[6:], ' ') AS after_status,
        if(starts_with(after_status, suite || ' ') OR starts_with(after_status, suite || ':'),
            after_status[length(suite) + 1:], after_status) AS rest,
        least(nullif(strpos(rest, ': '), 0), nullif(strpos(rest, ' — '), 0), length(rest) + 1) AS split
    FROM lines WHERE text[:5] IN ('PASS ', 'PASS:', 'FAIL ', 'FAIL:')
)
SELECT pod, line_no, preview, logged_at, suite, text[:4] AS status,
    nullif(regexp_replace(left(rest, split - 1), '^[ \t-\r]+|[ \t-\r]+$', '', 'g'), '') AS name,
    nullif(regexp_replace(rest[split + 2:], '^[ \t-\r]+|[ \t-\r]+$', '', 'g'), '') AS detail
FROM checks
