WITH figures AS (
    SELECT (SELECT count(*) FROM products) AS products,
        (SELECT count(*) FROM categories WHERE id IN (SELECT category_id FROM products)) AS categories_used,
        (SELECT count(*) FROM products p WHERE (SELECT count(*) FROM reviews WHERE product_id = p.id) < 2)
            AS products_under_two_reviews,
        (SELECT count(DISTINCT rating) FROM reviews WHERE product_id IN (SELECT id FROM products)) AS distinct_ratings
)
SELECT *,
    products >= 10 AND categories_used >= 3 AND products_under_two_reviews = 0 AND distinct_ratings >= 2 AS sufficient
FROM figures
