SELECT id, row_number() OVER (ORDER BY created_at DESC NULLS FIRST, id)::INT AS position, product_id,
    (SELECT name FROM products WHERE products.id = product_id) AS product_name, quantity, status, created_at
FROM shop_orders
QUALIFY position <= 50
