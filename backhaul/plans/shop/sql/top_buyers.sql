WITH buyers AS (
    SELECT c.name AS customer_name, sum(o.total_amount)::DECIMAL(20,2) AS total_amount, count(*) AS total_quantity,
           string_agg(i.product_name, '-' ORDER BY i.product_name) AS product_names
    FROM shop_order_items i
    JOIN shop_orders o ON o.id = i.order_id
    JOIN shop_customers c ON c.id = o.customer_id
    WHERE contains(i.product_name, '鞋')
    GROUP BY c.name
)
SELECT *, (row_number() OVER (ORDER BY total_amount DESC, customer_name))::INT AS position
FROM buyers
QUALIFY position <= 3
