SELECT id AS order_id, customer_id,
       lag(total_amount) OVER history AS previous_amount, lead(total_amount) OVER history AS next_amount,
       (order_date - lag(order_date) OVER history)::INT AS days_since_previous,
       first_value(total_amount) OVER history AS first_amount, last_value(total_amount) OVER history AS last_amount
FROM shop_orders
WINDOW history AS (
    PARTITION BY customer_id ORDER BY order_date, id ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING
)
