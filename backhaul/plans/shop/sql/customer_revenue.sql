SELECT c.id AS customer_id, c.name AS customer_name, sum(o.total_amount)::DECIMAL(20,2) AS total_amount,
       row_number() OVER (ORDER BY sum(o.total_amount) DESC, c.id) AS position
FROM shop_customers c JOIN shop_orders o ON o.customer_id = c.id
GROUP BY c.id, c.name
