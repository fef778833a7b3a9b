SELECT
    restaurant_id,
    restaurant_name,
    coalesce(arg_max(order_id, (creation_date, order_id)) FILTER (creation_date IS NOT NULL), 0)
        AS last_order_id,
    coalesce(max(creation_date), '1900-01-01') AS last_order_date,
    count(order_id) AS total_orders_synced,
    true AS migrated
FROM page_trackers LEFT JOIN restaurant_orders USING (restaurant_id)
GROUP BY restaurant_id, restaurant_name
UNION ALL
SELECT restaurant_id, restaurant_name, last_order_id, last_order_date, total_orders_synced, false
FROM sync_checkpoints ANTI JOIN page_trackers USING (restaurant_id)
