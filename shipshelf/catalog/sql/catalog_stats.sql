SELECT count(*) AS total_products,
    (SELECT count(*) FROM categories) AS total_categories,
    (SELECT count(*) FROM reviews) AS total_reviews,
    (SELECT count(*) FROM shop_orders) AS total_orders,
    count(*) FILTER (stock = 0) AS out_of_stock,
    count(*) FILTER (stock BETWEEN 1 AND 4) AS low_stock,
    (SELECT ((200 * sum(rating) + count(rating)) // (2 * count(rating)))::BIGINT * 0.01 FROM reviews)::DECIMAL(12, 2)
        AS avg_rating,
    (SELECT coalesce(list_sort(list(DISTINCT name)), []) FROM categories) AS categories
FROM products
