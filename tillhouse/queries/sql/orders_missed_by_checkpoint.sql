SELECT restaurant_id, order_id, creation_date, last_order_date
FROM {{listed_orders}}
WHERE last_order_id IS NOT NULL
    AND (creation_date, order_id) <= (last_order_date, last_order_id)
    AND order_id NOT IN (SELECT order_id FROM restaurant_orders)
