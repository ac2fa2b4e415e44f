SELECT 'products' AS section, id, row_number() OVER (ORDER BY created_at NULLS LAST, id) AS position FROM products
UNION ALL
SELECT 'categories', id, row_number() OVER (ORDER BY name, id) FROM categories
UNION ALL
SELECT 'reviews', id, row_number() OVER (ORDER BY created_at NULLS LAST, id)
FROM reviews WHERE product_id IN (SELECT id FROM products)
UNION ALL
SELECT 'total_orders', 0, 1
