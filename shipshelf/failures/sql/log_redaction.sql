SELECT DISTINCT pod, line_no, preview,
    regexp_replace(
        regexp_replace(line, '(://[^ \t-\r/@:]+:)[^ \t-\r/@]+@', '\1[REDACTED]@', 'g'),
        '(password=|token=|secret=|Bearer )[^ \t-\r]+', '\1[REDACTED]', 'gi'
    ) AS redacted_line
FROM log_lines WHERE redacted_line <> line
