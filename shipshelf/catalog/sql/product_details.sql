SELECT p.id AS product_id,
    if(r.id IS NULL, 0, row_number() OVER (PARTITION BY p.id ORDER BY r.created_at DESC NULLS FIRST, r.id)) AS position,
    p.name, price, stock, coalesce(discount_pct, 0)::DECIMAL(5, 2) AS discount_pct, c.name AS category_name,
    r.id AS review_id, author, rating, comment, r.created_at AS reviewed_at
FROM products p LEFT JOIN reviews r ON r.product_id = p.id LEFT JOIN categories c ON c.id = category_id
