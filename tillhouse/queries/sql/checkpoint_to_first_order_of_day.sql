WITH firsts AS (
    SELECT * FROM (
        SELECT
            restaurant_id, order_id, creation_date,
            row_number() OVER (PARTITION BY restaurant_id ORDER BY order_id) AS n
        FROM restaurant_orders
    )
    WHERE creation_date >= '2025-01-01'
    QUALIFY row_number() OVER (PARTITION BY restaurant_id ORDER BY creation_date, order_id) = 1
)
SELECT
    restaurant_id,
    restaurant_name,
    coalesce(order_id, last_order_id) AS last_order_id,
    coalesce(creation_date, last_order_date) AS last_order_date,
    coalesce(n, total_orders_synced) AS total_orders_synced,
    order_id IS NOT NULL AS updated
FROM sync_checkpoints LEFT JOIN firsts USING (restaurant_id)
