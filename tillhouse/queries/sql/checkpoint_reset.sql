SELECT
    restaurant_id,
    0::BIGINT AS last_order_id,
    TIMESTAMP '1900-01-01' AS last_order_date,
    total_orders_synced::BIGINT AS total_orders_synced
FROM sync_checkpoints
