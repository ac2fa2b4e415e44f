WITH ratings AS (
    SELECT product_id, count(*) AS review_count,
        ((200 * sum(rating) + count(rating)) // (2 * count(rating)))::BIGINT * 0.01 AS avg_rating
    FROM reviews GROUP BY product_id
)
SELECT p.id, row_number() OVER (ORDER BY p.created_at DESC NULLS FIRST, p.id)::INT AS position,
    p.name, description, price, stock, coalesce(discount_pct, 0)::DECIMAL(5, 2) AS discount_pct, created_at,
    c.name AS category_name, avg_rating::DECIMAL(12, 2) AS avg_rating, coalesce(review_count, 0) AS review_count
FROM products p LEFT JOIN categories c ON c.id = category_id LEFT JOIN ratings ON product_id = p.id
QUALIFY position <= 50
