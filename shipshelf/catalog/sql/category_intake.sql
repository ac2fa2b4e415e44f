WITH requests AS (
    SELECT DISTINCT request_id, received_at,
        CASE WHEN json_type(try_cast(body AS JSON)) = 'OBJECT' THEN body ELSE '{}' END AS doc
    FROM write_requests WHERE route = 'POST /api/categories'
), cleaned AS (
    SELECT request_id, received_at,
        left(regexp_replace(coalesce(doc ->> 'name', ''), '^[\pZ\t-\r\x{85}]+|[\pZ\t-\r\x{85}]+$', '', 'g'), 100)
            AS name,
        left(regexp_replace(coalesce(doc ->> 'slug', ''), '^[\pZ\t-\r\x{85}]+|[\pZ\t-\r\x{85}]+$', '', 'g'), 100)
            AS slug
    FROM requests
), decided AS (
    SELECT *,
        CASE
            WHEN name = '' OR slug = '' THEN 400
            WHEN slug IN (SELECT slug FROM categories) THEN 500
            WHEN row_number() OVER (PARTITION BY slug, name = '' ORDER BY received_at, request_id) > 1 THEN 500
            ELSE 201
        END AS status
    FROM cleaned
)
SELECT request_id, status, name, slug,
    CASE WHEN status = 201 THEN (SELECT greatest(max(id), 0) FROM categories)
        + row_number() OVER (PARTITION BY status ORDER BY received_at, request_id) END AS new_id
FROM decided
