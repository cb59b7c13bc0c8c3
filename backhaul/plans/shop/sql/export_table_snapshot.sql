SELECT id, customer_id, order_date, total_amount, strftime(order_date, '%Y-%m') AS order_month
FROM shop_orders
