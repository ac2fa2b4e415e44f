WITH requests AS (
    SELECT DISTINCT request_id, received_at, product_id,
        CASE WHEN json_type(try_cast(body AS JSON)) = 'OBJECT' THEN body ELSE '{}' END AS doc
    FROM write_requests WHERE route = 'POST /api/products/{id}/reviews'
), decided AS (
    SELECT *,
        CASE
            WHEN NOT json_exists(doc, '$.rating') THEN 0
            WHEN json_type(doc, '$.rating') = 'DOUBLE'
                THEN try_cast(trunc(try_cast(doc ->> 'rating' AS DOUBLE)) AS BIGINT)
            WHEN regexp_full_match(doc ->> 'rating', '\s*[+-]?[0-9]+\s*') THEN try_cast(doc ->> 'rating' AS BIGINT)
        END AS rating,
        CASE
            WHEN rating IS NULL THEN 500
            WHEN rating NOT BETWEEN 1 AND 5 THEN 400
            WHEN product_id IN (SELECT id FROM products) THEN 201
            ELSE 404
        END AS status
    FROM requests
)
SELECT request_id, product_id, status, rating, left(coalesce(doc ->> 'author', 'anonymous'), 50) AS author,
    nullif(left(doc ->> 'comment', 500), '') AS comment,
    CASE WHEN status = 201 THEN (SELECT greatest(max(id), 0) FROM reviews)
        + row_number() OVER (PARTITION BY status ORDER BY received_at, request_id) END AS new_id
FROM decided
