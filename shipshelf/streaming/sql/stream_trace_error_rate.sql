WITH timed AS (
    SELECT floor(list_min([s.start_us FOR s IN spans]) / 6e7) - unnest(range(10)) AS first_minute,
        len([t FOR t IN flatten([s.tags FOR s IN spans])
            IF t.key = 'error' AND t.value <> ''
                AND concat(t.type, ':', t.value) NOT IN ('bool:false', 'int64:0')]) AS flags
    FROM traces
)
SELECT to_timestamp(first_minute * 60) AS window_start, count(*) AS traces, count(*) FILTER (flags > 0) AS failing,
    failing / count(*) AS error_rate
FROM timed WHERE first_minute IS NOT NULL
GROUP BY first_minute
