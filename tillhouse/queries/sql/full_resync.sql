WITH listed AS (
    SELECT
        *,
        order_id IN (SELECT requested_order_id FROM {{usable_fetches}}) AS is_synced,
        order_id IN (SELECT order_id FROM restaurant_orders) AS was_stored
    FROM {{order_lists}}
),
counted AS (
    SELECT
        restaurant_id,
        count(order_id) AS listed,
        count(*) FILTER (is_synced) AS synced,
        count(*) FILTER (NOT is_synced) AS failed,
        count(*) FILTER (is_synced AND was_stored) AS reloaded,
        max({'date': creation_date, 'id': order_id}) FILTER (is_synced) AS newest
    FROM (SELECT DISTINCT restaurant_id FROM order_pages) LEFT JOIN listed USING (restaurant_id)
    GROUP BY ALL
)
SELECT
    restaurant_id, listed, synced, failed, reloaded,
    coalesce(newest.id, 0) AS last_order_id,
    coalesce(newest.date, '1900-01-01') AS last_order_date,
    coalesce(total_orders_synced, 0) + synced AS total_orders_synced
FROM counted LEFT JOIN sync_checkpoints USING (restaurant_id)
