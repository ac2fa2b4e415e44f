WITH profiles(table_name, row_count, names, filled) AS (
    SELECT 'categories', count(*), ['id', 'name', 'slug'], [count(id), count(name), count(slug)] FROM categories
    UNION ALL
    SELECT 'products', count(*),
        ['id', 'name', 'description', 'category_id', 'price', 'stock', 'discount_pct', 'created_at', 'featured'],
        [count(id), count(name), count(description), count(category_id), count(price), count(stock),
            count(discount_pct), count(created_at), count(*)]
    FROM products
    UNION ALL
    SELECT 'reviews', count(*), ['id', 'product_id', 'author', 'rating', 'comment', 'created_at'],
        [count(id), count(product_id), count(author), count(rating), count(comment), count(created_at)]
    FROM reviews
    UNION ALL
    SELECT 'shop_orders', count(*), ['id', 'product_id', 'quantity', 'status', 'created_at'],
        [count(id), count(product_id), count(quantity), count(status), count(created_at)]
    FROM shop_orders
)
SELECT table_name, unnest(names) AS column_name, generate_subscripts(names, 1)::INT AS position, row_count,
    row_count - unnest(filled) AS null_count
FROM profiles
