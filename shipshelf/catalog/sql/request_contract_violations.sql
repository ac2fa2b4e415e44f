WITH fields(route, field, kind, low, high, required, nullable) AS (
    VALUES ('POST /api/categories', 'name', 'string', 1, 100, true, false),
        ('POST /api/categories', 'slug', 'string', 1, 100, true, false),
        ('POST /api/products', 'name', 'string', 1, 100, true, false),
        ('POST /api/products', 'price', 'number', 0, NULL, true, false),
        ('POST /api/products', 'stock', 'integer', 0, NULL, false, false),
        ('POST /api/products', 'discount_pct', 'number', 0, 100, false, false),
        ('POST /api/products', 'category_id', 'integer', 1, NULL, false, true),
        ('POST /api/products', 'description', 'string', NULL, NULL, false, true),
        ('POST /api/products/{id}/reviews', 'rating', 'integer', 1, 5, true, false),
        ('POST /api/products/{id}/reviews', 'author', 'string', NULL, 50, false, false),
        ('POST /api/products/{id}/reviews', 'comment', 'string', NULL, 500, false, true),
        ('POST /api/orders', 'product_id', 'integer', 1, NULL, true, false),
        ('POST /api/orders', 'quantity', 'integer', 1, NULL, false, false)
), requests AS (
    SELECT DISTINCT request_id, route, CASE WHEN json_type(try_cast(body AS JSON)) = 'OBJECT' THEN body END AS doc
    FROM write_requests WHERE route IN (SELECT route FROM fields)
), sent AS (
    SELECT *, json_type(doc, '$.' || field) AS found, doc ->> ('$.' || field) AS written,
        if(kind = 'string', length(written), try_cast(written AS DOUBLE)) AS size
    FROM requests JOIN fields USING (route) WHERE doc IS NOT NULL
)
SELECT request_id, field, route,
    CASE
        WHEN found IS NULL THEN if(required, 'required', NULL)
        WHEN found = 'NULL' THEN if(nullable, NULL, 'type')
        WHEN kind = 'string' AND found <> 'VARCHAR' THEN 'type'
        WHEN kind <> 'string' AND found NOT IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'type'
        WHEN kind = 'integer' AND size <> trunc(size) THEN 'type'
        WHEN size < low THEN 'min'
        WHEN size > high THEN 'max'
    END AS rule
FROM sent WHERE rule IS NOT NULL
UNION ALL
SELECT request_id, '$', route, 'type' FROM requests WHERE doc IS NULL
