SELECT product_name, count(*) AS line_count, sum(quantity)::BIGINT AS units,
       sum(quantity * price::DECIMAL(21,2))::DECIMAL(31,2) AS revenue,
       min(price) AS min_price, max(price) AS max_price, sum(price)::DOUBLE / count(*) AS avg_price
FROM shop_order_items
GROUP BY product_name
HAVING count(*) > 5
