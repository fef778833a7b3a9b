SELECT page_id, position, restaurant_id, page_index, order_id, creation_date FROM {{entries}}
