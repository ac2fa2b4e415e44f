WITH decided AS (
    SELECT request_id, product_id,
        CASE
            WHEN product_id IS NULL OR product_id NOT IN (SELECT id FROM products) THEN 404
            WHEN product_id IN (SELECT product_id FROM shop_orders) THEN 500
            WHEN row_number() OVER (PARTITION BY product_id ORDER BY received_at, request_id) = 1 THEN 204
            ELSE 404
        END AS status
    FROM (SELECT DISTINCT * FROM write_requests WHERE route = 'DELETE /api/products/{id}')
)
SELECT *, (SELECT count(*) FROM reviews r WHERE r.product_id = decided.product_id AND status = 204) AS reviews_deleted
FROM decided
