SELECT customer_id, count(*) AS order_count, count(*) FILTER (total_amount >= 1000) AS large_orders
FROM shop_orders
GROUP BY customer_id
