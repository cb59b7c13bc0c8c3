WITH sold AS (
    SELECT strftime(o.order_date, '%Y-%m') AS order_month, i.product_name, sum(i.quantity)::BIGINT AS units
    FROM shop_order_items i JOIN shop_orders o ON o.id = i.order_id
    GROUP BY ALL
)
SELECT *, (rank() OVER by_units)::INT AS sales_rank, (dense_rank() OVER by_units)::INT AS sales_dense_rank,
       (row_number() OVER (PARTITION BY order_month ORDER BY units DESC, product_name))::INT AS position
FROM sold
WINDOW by_units AS (PARTITION BY order_month ORDER BY units DESC)
