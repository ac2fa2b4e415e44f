WITH errors AS (
    SELECT DISTINCT pod, line_no, regexp_replace(line, '^[ \t-\r]+|[ \t-\r]+$', '', 'g') AS text
    FROM log_lines WHERE regexp_matches(text, '^(FAIL |FAIL:|ERROR|Traceback)')
)
SELECT regexp_replace(text, '\d+', '#', 'g') AS signature, count(*) AS estimated_lines,
    sum(count(*)) OVER ()::BIGINT AS total_lines
FROM errors
GROUP BY signature
QUALIFY 200 * estimated_lines >= total_lines
