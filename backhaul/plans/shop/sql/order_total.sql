WITH totals AS (
    SELECT order_id, TRY_CAST(sum(quantity * price::DECIMAL(21,2)) AS DECIMAL(10,2)) AS line_total
    FROM shop_order_items
    GROUP BY order_id
)
SELECT o.id AS order_id, o.total_amount AS stored_total, line_total, o.total_amount = line_total AS agrees
FROM shop_orders o LEFT JOIN totals t ON t.order_id = o.id
