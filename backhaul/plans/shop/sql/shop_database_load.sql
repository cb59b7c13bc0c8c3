WITH customers AS (SELECT id, if(length(name) > 255, 'too_long', 'loaded') AS outcome FROM shop_customers),
     placed AS (
         SELECT id,
                if(customer_id IN (SELECT id FROM customers WHERE outcome = 'loaded'), 'loaded', 'orphan') AS outcome
         FROM shop_orders
     )
SELECT 'shop_customers' AS table_name, id, outcome FROM customers
UNION ALL
SELECT 'shop_orders', id, outcome FROM placed
UNION ALL
SELECT 'shop_order_items', id,
       CASE WHEN order_id NOT IN (SELECT id FROM placed WHERE outcome = 'loaded') THEN 'orphan'
            WHEN length(product_name) > 255 THEN 'too_long' ELSE 'loaded' END
FROM shop_order_items
