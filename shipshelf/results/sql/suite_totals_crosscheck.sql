WITH lines AS (
    SELECT DISTINCT pod, job, line_no, regexp_replace(line, '^[ \t-\r]+|[ \t-\r]+$', '', 'g') AS text
    FROM log_lines WHERE ends_with(job, '-tests')
), totals AS (
    SELECT pod, job, regexp_extract_all(text, '\d+')::BIGINT[] AS numbers, numbers[1] AS reported_passed,
        if(contains(text, '/'), numbers[2] - numbers[1], numbers[2]) AS reported_failed
    FROM lines
    WHERE regexp_full_match(text, '(Results: )?\d{1,9} passed, \d{1,9} failed|\d{1,9}/\d{1,9} request\(s\) passed')
    QUALIFY line_no = max(line_no) OVER (PARTITION BY pod, job)
), counts AS (
    SELECT pod, job, count(*) FILTER (text[:5] IN ('PASS ', 'PASS:')) AS passed,
        count(*) FILTER (text[:5] IN ('FAIL ', 'FAIL:')) AS failed
    FROM lines GROUP BY pod, job
)
SELECT pod, job, passed, failed, reported_passed, reported_failed,
    CASE
        WHEN reported_passed IS NULL THEN 'no_totals'
        WHEN passed = reported_passed AND failed = reported_failed THEN 'match'
        ELSE 'mismatch'
    END AS verdict
FROM counts LEFT JOIN totals USING (pod, job)
