WITH requests AS (
         SELECT DISTINCT customer_id AS old_id, new_customer_id AS new_id FROM shop_changes
         WHERE op = 'renumber_customer' AND customer_id IS NOT NULL AND new_customer_id IS NOT NULL
     ),
     unrivalled AS (
         SELECT * FROM requests
         QUALIFY count(*) OVER (PARTITION BY old_id) = 1 AND count(*) OVER (PARTITION BY new_id) = 1
     ),
     accepted AS (
         SELECT * FROM unrivalled
         WHERE old_id IN (SELECT id FROM shop_customers) AND new_id NOT IN (SELECT id FROM shop_customers)
     ),
     uses AS (
         SELECT 'shop_customers' AS table_name, id AS original_id, id AS old_id FROM shop_customers
         UNION ALL
         SELECT 'shop_orders', id, customer_id FROM shop_orders
     )
SELECT table_name, original_id, coalesce(new_id, old_id) AS customer_id, new_id IS NOT NULL AS changed
FROM uses LEFT JOIN accepted USING (old_id)
