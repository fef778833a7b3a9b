SELECT order_id, fetch_id, restaurant_id, customer_id, creation_date, total::DOUBLE AS total
FROM {{fetched_orders}} ANTI JOIN restaurant_orders USING (order_id)
QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY fetch_id) = 1
