SELECT
    restaurant_id,
    c.last_order_id AS previous_order_id,
    coalesce(arg_max(order_id, (creation_date, order_id)) FILTER (creation_date < '2025-04-01'), 0)
        AS last_order_id,
    coalesce(max(creation_date) FILTER (creation_date < '2025-04-01'), '1900-01-01')
        AS last_order_date,
    c.total_orders_synced::BIGINT AS total_orders_synced,
    count(*) FILTER (creation_date >= '2025-04-01') AS orders_to_resync
FROM sync_checkpoints c LEFT JOIN restaurant_orders USING (restaurant_id)
GROUP BY restaurant_id, c.last_order_id, c.total_orders_synced
