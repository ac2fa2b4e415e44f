SELECT own.id AS product_id, other.id AS related_id,
    row_number() OVER (PARTITION BY own.id ORDER BY other.created_at DESC NULLS FIRST, other.id)::INT AS position,
    other.name AS related_name,
    round(other.price::DECIMAL(20, 2) * (100 - coalesce(other.discount_pct, 0)) * 0.01, 2)::DECIMAL(12, 2)
        AS discounted_price,
    if(discounted_price = 0, other.price, discounted_price) AS published_price
FROM products own JOIN products other ON other.category_id = own.category_id AND other.id <> own.id
WHERE other.stock > 0
QUALIFY position <= 5
