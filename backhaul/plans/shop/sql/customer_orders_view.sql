SELECT name AS customer_name, shop_orders.id AS order_id, order_date, total_amount
FROM shop_orders JOIN shop_customers ON shop_customers.id = customer_id
