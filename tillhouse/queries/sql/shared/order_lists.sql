-- Each restaurant's list of entries that have an id and a date, set against its checkpoint.
SELECT
    e.*,
    row_number() OVER list AS list_position,
    last_order_id IS NOT NULL
        AND (creation_date, order_id) <= (last_order_date, last_order_id) AS is_old,
    coalesce(bool_or(order_id = last_order_id) OVER list, false) AS is_counting
FROM {{reachable_entries}} e
LEFT JOIN sync_checkpoints USING (restaurant_id)
WHERE order_id IS NOT NULL AND creation_date IS NOT NULL
WINDOW list AS (PARTITION BY restaurant_id ORDER BY page_index, page_id, position)
