WITH rules(rule, table_name, column_name) AS (
    VALUES (1, 'categories', 'slug'), (2, 'categories', 'name'), (3, 'products', 'name'),
        (4, 'products', 'category_id'), (5, 'products', 'price'), (6, 'products', 'stock'),
        (7, 'products', 'discount_pct'), (8, 'reviews', 'product_id'), (9, 'reviews', 'rating'),
        (10, 'shop_orders', 'product_id'), (11, 'shop_orders', 'quantity'), (12, 'shop_orders', 'status')
), verdicts(rule, id, sound) AS (
    SELECT 1, id, count(*) OVER (PARTITION BY slug) = 1 FROM categories
    UNION ALL SELECT 2, id, length(name) BETWEEN 1 AND 100 FROM categories
    UNION ALL SELECT 3, id, length(name) BETWEEN 1 AND 100 FROM products
    UNION ALL SELECT 4, id, if(category_id IS NULL, NULL, category_id IN (SELECT id FROM categories)) FROM products
    UNION ALL SELECT 5, id, price >= 0 FROM products
    UNION ALL SELECT 6, id, stock >= 0 FROM products
    UNION ALL SELECT 7, id, discount_pct BETWEEN 0 AND 100 FROM products
    UNION ALL SELECT 8, id, if(product_id IS NULL, NULL, product_id IN (SELECT id FROM products)) FROM reviews
    UNION ALL SELECT 9, id, rating BETWEEN 1 AND 5 FROM reviews
    UNION ALL SELECT 10, id, if(product_id IS NULL, NULL, product_id IN (SELECT id FROM products)) FROM shop_orders
    UNION ALL SELECT 11, id, quantity >= 1 FROM shop_orders
    UNION ALL SELECT 12, id, status IN ('pending', 'confirmed', 'shipped', 'cancelled') FROM shop_orders
)
SELECT table_name, column_name, count(id) AS checked, count(id) FILTER (sound IS NULL) AS null_count,
    count(id) FILTER (NOT sound) AS violations, min(id) FILTER (NOT sound) AS first_id
FROM rules LEFT JOIN verdicts USING (rule)
GROUP BY table_name, column_name
