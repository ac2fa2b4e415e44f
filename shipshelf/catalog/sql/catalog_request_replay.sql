WITH RECURSIVE requests AS (
    SELECT DISTINCT request_id, received_at, route, product_id,
        CASE WHEN json_type(try_cast(body AS JSON)) = 'OBJECT' THEN body ELSE '{}' END AS doc
    FROM write_requests WHERE product_id <> 0
), queue AS MATERIALIZED (
    SELECT product_id, route, row_number() OVER (PARTITION BY product_id ORDER BY received_at, request_id) AS turn,
        CASE
            WHEN NOT json_exists(doc, '$.quantity') THEN 1
            WHEN json_type(doc, '$.quantity') = 'DOUBLE'
                THEN try_cast(trunc(try_cast(doc ->> 'quantity' AS DOUBLE)) AS BIGINT)
            WHEN regexp_full_match(doc ->> 'quantity', '\s*[+-]?[0-9]+\s*') THEN try_cast(doc ->> 'quantity' AS BIGINT)
        END AS quantity,
        CASE
            WHEN NOT json_exists(doc, '$.rating') THEN 0
            WHEN json_type(doc, '$.rating') = 'DOUBLE'
                THEN try_cast(trunc(try_cast(doc ->> 'rating' AS DOUBLE)) AS BIGINT)
            WHEN regexp_full_match(doc ->> 'rating', '\s*[+-]?[0-9]+\s*') THEN try_cast(doc ->> 'rating' AS BIGINT)
        END AS rating
    FROM requests
), states(product_id, turn, deleted, stock, order_count, review_count) AS (
    SELECT id, 0::BIGINT, false, stock::BIGINT,
        (SELECT count(*) FROM shop_orders WHERE product_id = p.id),
        (SELECT count(*) FROM reviews WHERE product_id = p.id)
    FROM products p
    UNION ALL
    SELECT q.product_id, q.turn, route = 'DELETE /api/products/{id}' AND order_count = 0,
        if(route = 'POST /api/orders' AND quantity BETWEEN 1 AND stock, stock - quantity, stock),
        if(route = 'POST /api/orders' AND quantity BETWEEN 1 AND stock, order_count + 1, order_count),
        if(route = 'POST /api/products/{id}/reviews' AND rating BETWEEN 1 AND 5, review_count + 1, review_count)
    FROM states s JOIN queue q ON q.product_id = s.product_id AND q.turn = s.turn + 1
    WHERE NOT deleted
)
SELECT product_id, deleted, if(deleted, NULL, stock)::INT AS stock, order_count,
    if(deleted, 0, review_count) AS review_count
FROM states
QUALIFY turn = max(turn) OVER (PARTITION BY product_id)
