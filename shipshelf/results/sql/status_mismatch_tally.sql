WITH failures AS (
    SELECT DISTINCT *, regexp_extract(line, 'expected (\d{3}) got (\d{3})(?:\D|$)', ['expected', 'actual']) AS codes
    FROM log_lines WHERE ends_with(job, '-tests') AND regexp_matches(line, '^[ \t-\r]*FAIL[ :]')
)
SELECT left(job, -6) AS suite, codes.expected::INT AS expected, codes.actual::INT AS actual, count(*) AS failures,
    count(DISTINCT preview) AS previews, max(logged_at) AS last_seen_at
FROM failures WHERE codes.expected <> ''
GROUP BY ALL
