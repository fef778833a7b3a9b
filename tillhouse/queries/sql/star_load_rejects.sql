SELECT order_id, restaurant_id, reason FROM {{screened_orders}} WHERE reason IS NOT NULL
