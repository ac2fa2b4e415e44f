WITH pages AS (
    SELECT deployment_id, try_cast(unnest(file_pages) AS JSON) AS page, generate_subscripts(file_pages, 1) AS page_no
    FROM pr_pushes
), lists AS (
    SELECT deployment_id, page_no, page -> '$[*]' AS entries
    FROM pages WHERE json_type(page) = 'ARRAY'
    QUALIFY min(json_array_length(page)) OVER (PARTITION BY deployment_id ORDER BY page_no) > 0
), entries AS (
    SELECT deployment_id, page_no, unnest(entries) AS entry, generate_subscripts(entries, 1) AS entry_no FROM lists
)
SELECT deployment_id, row_number() OVER (PARTITION BY deployment_id ORDER BY page_no, entry_no)::INT AS position,
    entry ->> 'filename' AS filename, entry ->> 'status' AS status,
    try_cast(entry ->> 'additions' AS BIGINT) AS additions, try_cast(entry ->> 'deletions' AS BIGINT) AS deletions,
    left(coalesce(entry ->> 'patch', ''), 300) AS patch
FROM entries
