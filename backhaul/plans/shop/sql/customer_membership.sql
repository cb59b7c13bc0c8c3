WITH deleted AS (SELECT customer_id FROM shop_changes WHERE op = 'delete_customer')
SELECT 'with_orders' AS test_name, id AS customer_id
FROM shop_customers WHERE id IN (SELECT customer_id FROM shop_orders)
UNION ALL
SELECT 'without_orders', id FROM shop_customers WHERE id NOT IN (SELECT customer_id FROM shop_orders)
UNION ALL
SELECT 'not_deleted', id FROM shop_customers WHERE id NOT IN (FROM deleted WHERE customer_id IS NOT NULL)
UNION ALL
SELECT 'not_deleted_strict', id FROM shop_customers WHERE id NOT IN (FROM deleted)
