SELECT
    restaurant_id, order_id, creation_date,
    order_id IN (SELECT order_id FROM restaurant_orders) AS already_stored
FROM {{listed_orders}}
WHERE last_order_id IS NULL OR (creation_date, order_id) > (last_order_date, last_order_id)
