WITH gone_customers AS (
         SELECT id FROM shop_customers WHERE id IN (SELECT customer_id FROM shop_changes WHERE op = 'delete_customer')
     ),
     gone_orders AS (
         SELECT id FROM shop_orders WHERE id IN (SELECT order_id FROM shop_changes WHERE op = 'delete_order')
     ),
     cascaded_orders AS (FROM gone_orders UNION SELECT id FROM shop_orders WHERE customer_id IN (FROM gone_customers))
SELECT unnest(['cascade', 'set_null']) AS rule, 'shop_customers' AS table_name, id, NULL::BIGINT AS parent_id
FROM shop_customers WHERE id NOT IN (FROM gone_customers)
UNION ALL
SELECT 'cascade', 'shop_orders', id, customer_id FROM shop_orders WHERE id NOT IN (FROM cascaded_orders)
UNION ALL
SELECT 'cascade', 'shop_order_items', id, order_id FROM shop_order_items WHERE order_id NOT IN (FROM cascaded_orders)
UNION ALL
SELECT 'set_null', 'shop_orders', id, if(customer_id IN (FROM gone_customers), NULL, customer_id)
FROM shop_orders WHERE id NOT IN (FROM gone_orders)
UNION ALL
SELECT 'set_null', 'shop_order_items', id, if(order_id IN (FROM gone_orders), NULL, order_id) FROM shop_order_items
