SELECT id AS order_id, customer_id, count(*) OVER so_far AS running_count,
       (sum(total_amount) OVER so_far)::DECIMAL(20,2) AS running_total,
       min(total_amount) OVER so_far AS running_min, max(total_amount) OVER so_far AS running_max,
       running_total::DOUBLE / running_count AS running_avg,
       (sum(total_amount) OVER recent)::DECIMAL(20,2) AS total_30_days
FROM shop_orders
WINDOW so_far AS (PARTITION BY customer_id ORDER BY order_date, id),
       recent AS (PARTITION BY customer_id ORDER BY order_date RANGE BETWEEN INTERVAL 29 DAYS PRECEDING AND CURRENT ROW)
