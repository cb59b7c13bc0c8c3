WITH states AS (
    SELECT id AS customer_id, NULL::BIGINT AS seq, NULL::TIMESTAMP AS ts, name FROM shop_customers
    UNION
    SELECT customer_id, seq, ts, if(op = 'save_customer', name, NULL) FROM shop_changes
    WHERE customer_id IS NOT NULL AND (op = 'delete_customer' OR op = 'save_customer' AND length(name) <= 255)
), changes AS (
    SELECT * FROM states QUALIFY name IS DISTINCT FROM lag(name) OVER (PARTITION BY customer_id ORDER BY seq NULLS FIRST)
)
SELECT customer_id, count(name) OVER history AS version_no, name, ts AS valid_from, lead(ts) OVER history AS valid_to,
       lead(if(name IS NULL, 'delete', 'rename')) OVER history AS ended_by
FROM changes
WINDOW history AS (PARTITION BY customer_id ORDER BY seq NULLS FIRST)
QUALIFY name IS NOT NULL
