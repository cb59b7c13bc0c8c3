WITH lines AS (
    SELECT order_id,
           list({id: id, product_name: product_name, quantity: quantity, price: price} ORDER BY id) AS order_lines
    FROM shop_order_items
    GROUP BY order_id
)
SELECT o.id AS order_id, o.order_date, o.total_amount,
       CASE WHEN c.id IS NOT NULL THEN {id: c.id, name: c.name} END AS customer,
       coalesce(l.order_lines, []) AS order_lines
FROM shop_orders o
LEFT JOIN shop_customers c ON c.id = o.customer_id
LEFT JOIN lines l ON l.order_id = o.id
