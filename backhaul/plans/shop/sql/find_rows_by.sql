SELECT *, row_number() OVER (ORDER BY price DESC, id) AS position, count(*) OVER () AS total_count
FROM shop_order_items
WHERE quantity = 1
