WITH lines AS (
    SELECT *, row_number() OVER (PARTITION BY pod ORDER BY line_no DESC) <= 100 AS in_tail
    FROM (SELECT DISTINCT * FROM log_lines)
)
SELECT pod, count(*) AS line_count, max(line_no) - min(line_no) + 1 - count(*) AS missing_lines,
    min(line_no) FILTER (in_tail) AS first_line_no,
    string_agg(coalesce(line, ''), chr(10) ORDER BY line_no) FILTER (in_tail) AS tail
FROM lines
GROUP BY pod
