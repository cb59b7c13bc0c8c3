WITH detail AS (
    SELECT DISTINCT strftime(o.order_date, '%Y-%m') AS order_month, i.order_id, o.customer_id,
           trim(i.product_name, ' ') AS product, i.quantity, i.price, i.quantity * i.price::DECIMAL(21,2) AS amount
    FROM shop_order_items i
    JOIN shop_orders o ON o.id = i.order_id
    JOIN shop_customers c ON c.id = o.customer_id
    WHERE i.quantity != 0
)
SELECT order_month, count(DISTINCT order_id) AS order_count, count(DISTINCT customer_id) AS customer_count,
       count(*) AS line_count, sum(quantity)::BIGINT AS units, sum(amount)::DECIMAL(31,2) AS revenue,
       first(product ORDER BY product_amount DESC, product) AS top_product
FROM (SELECT *, sum(amount) OVER (PARTITION BY order_month, product) AS product_amount FROM detail)
GROUP BY order_month
