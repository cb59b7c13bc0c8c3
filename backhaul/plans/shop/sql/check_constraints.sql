SELECT 'change_primary_key' AS rule, seq AS row_id FROM shop_changes GROUP BY seq HAVING count(*) > 1
UNION
SELECT 'change_name_not_null', seq FROM shop_changes WHERE op = 'save_customer' AND name IS NULL
UNION
SELECT 'change_name_length', seq FROM shop_changes WHERE op = 'save_customer' AND length(name) > 255
UNION
SELECT 'change_foreign_key', seq FROM shop_changes
WHERE op = 'save_order' AND customer_id IS NOT NULL AND customer_id NOT IN (SELECT id FROM shop_customers)
UNION
SELECT 'customer_name_unique', id FROM shop_customers QUALIFY count(*) OVER (PARTITION BY name) > 1
UNION
SELECT 'order_foreign_key', id FROM shop_orders WHERE customer_id NOT IN (SELECT id FROM shop_customers)
UNION
SELECT 'item_foreign_key', id FROM shop_order_items WHERE order_id NOT IN (SELECT id FROM shop_orders)
