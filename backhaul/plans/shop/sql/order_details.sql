SELECT i.id AS item_id, c.name AS customer_name, o.order_date, o.total_amount, i.product_name, i.quantity, i.price,
       row_number() OVER (ORDER BY c.name, o.order_date, i.id) AS position
FROM shop_order_items i
JOIN shop_orders o ON o.id = i.order_id
JOIN shop_customers c ON c.id = o.customer_id
