WITH RECURSIVE requests AS (
    SELECT DISTINCT request_id, received_at, product_id,
        CASE WHEN json_type(try_cast(body AS JSON)) = 'OBJECT' THEN body ELSE '{}' END AS doc
    FROM write_requests WHERE route = 'POST /api/orders'
), screened AS MATERIALIZED (
    SELECT request_id, received_at, product_id,
        CASE
            WHEN NOT json_exists(doc, '$.quantity') THEN 1
            WHEN json_type(doc, '$.quantity') = 'DOUBLE'
                THEN try_cast(trunc(try_cast(doc ->> 'quantity' AS DOUBLE)) AS BIGINT)
            WHEN regexp_full_match(doc ->> 'quantity', '\s*[+-]?[0-9]+\s*') THEN try_cast(doc ->> 'quantity' AS BIGINT)
        END AS quantity,
        CASE
            WHEN quantity IS NULL THEN 500
            WHEN product_id IS NULL OR product_id = 0 OR quantity < 1 THEN 400
            WHEN product_id NOT IN (SELECT id FROM products) THEN 404
        END AS refusal
    FROM requests
), queue AS MATERIALIZED (
    SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY received_at, request_id) AS turn
    FROM screened WHERE refusal IS NULL
), served(product_id, turn, request_id, accepted, stock) AS (
    SELECT id, 0::BIGINT, NULL::BIGINT, false, stock::BIGINT FROM products
    UNION ALL
    SELECT q.product_id, q.turn, q.request_id, quantity <= stock, if(quantity <= stock, stock - quantity, stock)
    FROM served s JOIN queue q ON q.product_id = s.product_id AND q.turn = s.turn + 1
)
SELECT request_id, screened.product_id, quantity, coalesce(refusal, if(accepted, 201, 409)) AS status,
    stock::INT AS stock_after
FROM screened LEFT JOIN served USING (request_id)
