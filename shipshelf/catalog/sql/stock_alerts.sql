SELECT p.id AS product_id, p.name, coalesce(nullif(c.name, ''), 'Uncategorised') AS section, stock,
    if(stock = 0, 'out_of_stock', 'low_stock') AS alert
FROM products p LEFT JOIN categories c ON c.id = category_id
WHERE stock BETWEEN 0 AND 4
