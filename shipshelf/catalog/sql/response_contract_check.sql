WITH ratings AS (
    SELECT product_id AS id, (200 * sum(rating) + count(rating)) // (2 * count(rating)) AS hundredths
    FROM reviews GROUP BY product_id
), objects AS (
    SELECT 'Category' AS schema_name, id, [
        if(length(name) < 1, 'name:min', NULL), if(length(name) > 100, 'name:max', NULL),
        if(length(slug) < 1, 'slug:min', NULL), if(length(slug) > 100, 'slug:max', NULL)] AS broken
    FROM categories
    UNION ALL
    SELECT 'Product', id, [
        if(name = '', 'name:min', NULL), if(price < 0, 'price:min', NULL), if(stock < 0, 'stock:min', NULL),
        if(discount_pct < 0, 'discount_pct:min', NULL), if(discount_pct > 100, 'discount_pct:max', NULL),
        if(hundredths < 100, 'avg_rating:min', NULL), if(hundredths > 500, 'avg_rating:max', NULL),
        if(created_at IS NULL, 'created_at:type', NULL)]
    FROM products LEFT JOIN ratings USING (id)
    UNION ALL
    SELECT 'DiscountedProduct', id, [] FROM products WHERE stock > 0 AND discount_pct >= 0
    UNION ALL
    SELECT 'Review', id, [
        if(rating < 1, 'rating:min', NULL), if(rating > 5, 'rating:max', NULL),
        if(created_at IS NULL, 'created_at:type', NULL)]
    FROM reviews WHERE product_id IN (SELECT id FROM products)
    UNION ALL
    SELECT 'Order', id, [if(quantity < 1, 'quantity:min', NULL), if(created_at IS NULL, 'created_at:type', NULL)]
    FROM shop_orders
)
SELECT schema_name, id,
    coalesce(list_aggregate(list_sort(broken || [if(id < 1, 'id:min', NULL)]), 'string_agg', ','), '') AS violations,
    violations = '' AS passed
FROM objects
