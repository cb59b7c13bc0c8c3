WITH placed AS (
    SELECT *, (SELECT sum(quantity * price::DECIMAL(21,2)) FROM shop_order_items WHERE order_id = o.id) AS line_total
    FROM shop_orders o
),
measures (dimension, checked, passed) AS (
    SELECT 'completeness', count(*), count(line_total) FROM placed
    UNION ALL
    SELECT 'accuracy', count(line_total), count(*) FILTER (total_amount = line_total) FROM placed
    UNION ALL
    SELECT 'consistency', count(*), count(*) FILTER (customer_id IN (SELECT id FROM shop_customers)) FROM shop_orders
    UNION ALL
    SELECT 'timeliness', count(*), count(*) FILTER (DATE '2022-02-01' - order_date BETWEEN 0 AND 90) FROM shop_orders
    UNION ALL
    SELECT 'uniqueness', count(*), count(DISTINCT (order_id, product_name, quantity, price)) FROM shop_order_items
    UNION ALL
    SELECT 'validity', count(*), count(*) FILTER (quantity > 0 AND price > 0) FROM shop_order_items
)
SELECT *, passed / nullif(checked, 0) AS pass_rate FROM measures
