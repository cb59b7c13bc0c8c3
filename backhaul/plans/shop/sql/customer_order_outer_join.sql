SELECT c.id AS customer_id, c.name AS customer_name, o.id AS order_id, o.total_amount,
       CASE WHEN c.id IS NULL THEN 'order_only' WHEN o.id IS NULL THEN 'customer_only' ELSE 'both' END AS side
FROM shop_customers c FULL JOIN shop_orders o ON o.customer_id = c.id
