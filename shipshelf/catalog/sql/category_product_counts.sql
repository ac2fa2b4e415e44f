SELECT c.id, c.name, c.slug, count(p.id) AS product_count, row_number() OVER (ORDER BY c.name, c.id)::INT AS position
FROM categories c LEFT JOIN products p ON p.category_id = c.id
GROUP BY c.id, c.name, c.slug
