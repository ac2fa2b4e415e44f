WITH named AS (SELECT p.*, c.name AS category FROM products p LEFT JOIN categories c ON c.id = category_id)
SELECT query, id, row_number() OVER (PARTITION BY query ORDER BY name, id)::INT AS position,
    name, price, category, stock
FROM named
JOIN (VALUES ('lamp'), ('CAFÉ'), ('st_el'), ('100%')) searches(query)
    ON lower(name) LIKE '%' || lower(query) || '%' OR lower(category) LIKE '%' || lower(query) || '%'
QUALIFY position <= 50
