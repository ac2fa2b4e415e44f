WITH ratings AS (
    SELECT product_id, ((200 * sum(rating) + count(rating)) // (2 * count(rating)))::BIGINT * 0.01 AS mean
    FROM reviews GROUP BY product_id
), facts AS (
    SELECT p.id, coalesce(nullif(c.name, ''), 'Uncategorised') AS section, price, stock,
        coalesce(discount_pct, 0) AS discount, least(greatest(round(coalesce(mean, 0)), 0), 5)::INT AS n
    FROM products p LEFT JOIN categories c ON c.id = category_id LEFT JOIN ratings ON product_id = p.id
)
SELECT id AS product_id, section, count(*) OVER (PARTITION BY section) AS section_size,
    round(price::DECIMAL(20, 2) * (100 - discount) * 0.01, 2)::DECIMAL(12, 2) AS final_price,
    CASE WHEN discount > 0 THEN round(discount)::INT END AS badge_pct, discount >= 30 AS badge_high,
    CASE WHEN stock = 0 THEN 'red' WHEN stock < 5 THEN 'orange' ELSE 'green' END AS stock_band,
    repeat('★', n) || repeat('☆', 5 - n) AS stars
FROM facts
