WITH seeded_products AS (
    SELECT id, category_id, reason, row_number() OVER (PARTITION BY reason ORDER BY id) AS number
    FROM (
        SELECT p.id, category_id, if(category_id IS NOT NULL AND c.id IS NULL, 'reference', NULL) AS reason
        FROM products p LEFT JOIN categories c ON c.id = category_id
    )
), children AS (
    SELECT 'reviews' AS table_name, id, product_id, rating FROM reviews
    UNION ALL
    SELECT 'shop_orders', id, product_id, NULL FROM shop_orders
), decided AS (
    SELECT 'products' AS table_name, id, category_id AS parent, reason FROM seeded_products
    UNION ALL
    SELECT table_name, c.id, p.number,
        CASE WHEN rating NOT BETWEEN 1 AND 5 THEN 'rating'
            WHEN product_id IS NOT NULL AND p.id IS NULL THEN 'reference' END
    FROM children c LEFT JOIN seeded_products p ON p.id = product_id AND p.reason IS NULL
)
SELECT table_name, id AS source_id,
    if(reason IS NULL, row_number() OVER (PARTITION BY table_name, reason ORDER BY id), NULL) AS new_id,
    if(reason IS NULL, parent, NULL) AS parent_id, reason
FROM decided
