WITH requests AS (
    SELECT DISTINCT request_id, received_at,
        CASE WHEN json_type(try_cast(body AS JSON)) = 'OBJECT' THEN body ELSE '{}' END AS doc
    FROM write_requests WHERE route = 'POST /api/products'
), cleaned AS (
    SELECT *,
        left(regexp_replace(coalesce(doc ->> 'name', ''), '^[\pZ\t-\r\x{85}]+|[\pZ\t-\r\x{85}]+$', '', 'g'), 100)
            AS name,
        doc ->> 'description' AS description,
        (SELECT id FROM categories WHERE id = try_cast(doc ->> 'category_id' AS DOUBLE)) AS category_id,
        try_cast(doc ->> 'price' AS DECIMAL(10, 2)) AS price,
        if(json_exists(doc, '$.stock'), try_cast(trunc(try_cast(doc ->> 'stock' AS DOUBLE)) AS INT), 0) AS stock,
        try_cast(if(json_exists(doc, '$.discount_pct'), doc ->> 'discount_pct', '0') AS DECIMAL(5, 2)) AS discount_pct
    FROM requests
), decided AS (
    SELECT request_id, received_at,
        CASE
            WHEN name = '' OR (doc ->> 'price') IS NULL THEN 400
            WHEN price IS NULL OR stock IS NULL OR discount_pct IS NULL THEN 500
            WHEN (doc ->> 'category_id') IS NOT NULL AND category_id IS NULL THEN 500
            ELSE 201
        END AS status
    FROM cleaned
)
SELECT d.request_id, status, name, description, category_id, price, stock, discount_pct,
    CASE WHEN status = 201 THEN (SELECT greatest(max(id), 0) FROM products)
        + row_number() OVER (PARTITION BY status ORDER BY d.received_at, d.request_id) END AS new_id
FROM decided d LEFT JOIN cleaned c ON c.request_id = d.request_id AND status = 201
