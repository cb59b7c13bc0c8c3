SELECT customer_id, id AS order_id, order_date, total_amount
FROM shop_orders
WHERE customer_id IN (SELECT id FROM shop_customers)
