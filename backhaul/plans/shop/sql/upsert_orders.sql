WITH requests AS (SELECT DISTINCT * FROM shop_changes WHERE op = 'save_order'),
     versions AS (
         SELECT id, customer_id, order_date, total_amount, NULL::BIGINT AS seq FROM shop_orders
         UNION ALL
         SELECT order_id, customer_id, order_date, total_amount, seq FROM requests WHERE order_id IS NOT NULL
     ),
     merged AS (
         SELECT id, any_value(customer_id ORDER BY seq DESC NULLS LAST) AS customer_id,
                any_value(order_date ORDER BY seq DESC NULLS LAST) AS order_date,
                any_value(total_amount ORDER BY seq DESC NULLS LAST) AS total_amount,
                CASE WHEN count(seq) = 0 THEN 'kept' WHEN count(seq) = count(*) THEN 'inserted' ELSE 'updated' END
                    AS outcome
         FROM versions v
         GROUP BY id
         HAVING count(v.customer_id) > 0 AND count(v.order_date) > 0 AND count(v.total_amount) > 0
     )
SELECT * FROM merged
UNION ALL
SELECT (SELECT coalesce(max(id), 0) FROM merged) + row_number() OVER (ORDER BY seq),
       customer_id, order_date, total_amount, 'inserted'
FROM requests
WHERE order_id IS NULL AND customer_id IS NOT NULL AND order_date IS NOT NULL AND total_amount IS NOT NULL
