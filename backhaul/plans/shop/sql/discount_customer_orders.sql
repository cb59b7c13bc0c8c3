SELECT id, customer_id, order_date,
       if(discounted, round(total_amount * 0.9, 2), total_amount)::DECIMAL(10,2) AS total_amount, discounted
FROM (SELECT *, customer_id IN (SELECT id FROM shop_customers WHERE name = '蔺槐渚') AS discounted FROM shop_orders)
