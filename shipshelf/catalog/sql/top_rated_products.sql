WITH ratings AS (
    SELECT product_id, count(*) AS review_count,
        ((200 * sum(rating) + count(rating)) // (2 * count(rating)))::BIGINT * 0.01 AS mean
    FROM reviews GROUP BY product_id
)
SELECT p.id, row_number() OVER (ORDER BY mean DESC, review_count DESC, p.id)::INT AS position,
    p.name, price, c.name AS category, mean::DECIMAL(12, 2) AS avg_rating, review_count
FROM ratings JOIN products p ON p.id = product_id LEFT JOIN categories c ON c.id = category_id
QUALIFY position <= 10
