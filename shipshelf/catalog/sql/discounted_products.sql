SELECT p.id, row_number() OVER (ORDER BY discount_pct DESC, p.id) AS position, p.name, price, stock, discount_pct,
    round(price::DECIMAL(20, 2) * (100 - discount_pct) * 0.01, 2)::DECIMAL(12, 2) AS discounted_price,
    if(discounted_price = 0, price, discounted_price) AS published_price, c.name AS category_name
FROM products p LEFT JOIN categories c ON c.id = category_id
WHERE stock > 0 AND discount_pct >= 0
