SELECT id, order_id, product_name[1:64] AS title, quantity::BIGINT AS quantity,
       TRY_CAST(price AS DECIMAL(5,2)) AS price, 'CNY' AS currency,
       length(product_name) > 64 OR abs(shop_order_items.price) >= 1000 AS lossy
FROM shop_order_items
