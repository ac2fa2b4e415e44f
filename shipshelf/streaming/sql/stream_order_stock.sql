WITH RECURSIVE requests AS (
    SELECT DISTINCT request_id, received_at, product_id,
        CASE WHEN json_type(try_cast(body AS JSON)) = 'OBJECT' THEN body ELSE '{}' END AS doc
    FROM write_requests WHERE route = 'POST /api/orders' AND product_id <> 0
), queue AS MATERIALIZED (
    SELECT product_id, row_number() OVER (PARTITION BY product_id ORDER BY received_at, request_id) AS turn,
        CASE
            WHEN NOT json_exists(doc, '$.quantity') THEN 1
            WHEN json_type(doc, '$.quantity') = 'DOUBLE'
                THEN try_cast(trunc(try_cast(doc ->> 'quantity' AS DOUBLE)) AS BIGINT)
            WHEN regexp_full_match(doc ->> 'quantity', '\s*[+-]?[0-9]+\s*') THEN try_cast(doc ->> 'quantity' AS BIGINT)
        END AS quantity
    FROM requests WHERE quantity >= 1
), served(product_id, turn, sold, stock) AS (
    SELECT id, 0::BIGINT, 0::BIGINT, stock::BIGINT FROM products
    UNION ALL
    SELECT q.product_id, q.turn, if(quantity <= stock, quantity, 0), if(quantity <= stock, stock - quantity, stock)
    FROM served s JOIN queue q ON q.product_id = s.product_id AND q.turn = s.turn + 1
)
SELECT product_id, count(*) FILTER (sold > 0) AS accepted, count(*) FILTER (sold = 0) AS refused,
    sum(sold)::BIGINT AS units_sold, arg_max(stock, turn)::INT AS remaining_stock
FROM served WHERE turn > 0
GROUP BY product_id
