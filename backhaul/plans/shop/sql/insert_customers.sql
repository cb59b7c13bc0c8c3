SELECT id, name, NULL::BIGINT AS source_seq FROM shop_customers
UNION ALL
SELECT (SELECT coalesce(max(id), 0) FROM shop_customers) + row_number() OVER (ORDER BY seq), name, seq
FROM (SELECT DISTINCT * FROM shop_changes WHERE op = 'save_customer' AND customer_id IS NULL AND length(name) <= 255)
