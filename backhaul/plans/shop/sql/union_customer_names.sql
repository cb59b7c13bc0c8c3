WITH stored AS (SELECT name FROM shop_customers),
     queued AS (SELECT name FROM shop_changes WHERE op = 'save_customer')
SELECT 'all' AS union_kind, name FROM (FROM stored UNION ALL FROM queued)
UNION ALL
SELECT 'distinct', name FROM (FROM stored UNION FROM queued)
