SELECT c.id AS customer_id, c.name AS customer_name, sum(o.total_amount)::DECIMAL(20,2) AS total_amount,
       sum(o.total_amount)::DOUBLE / (SELECT nullif(sum(total_amount), 0)::DOUBLE FROM shop_orders) AS revenue_share
FROM shop_customers c JOIN shop_orders o ON o.customer_id = c.id
GROUP BY c.id, c.name
