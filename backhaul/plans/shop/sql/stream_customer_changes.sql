WITH deciding AS (
    SELECT * FROM shop_changes
    WHERE customer_id IS NOT NULL AND (op = 'delete_customer' OR op = 'save_customer' AND length(name) <= 255)
    QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY seq DESC) = 1
)
SELECT customer_id AS id, name, seq AS last_seq FROM deciding WHERE op = 'save_customer'
UNION ALL
SELECT id, name, NULL FROM shop_customers WHERE id NOT IN (SELECT customer_id FROM deciding)
