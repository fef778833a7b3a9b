WITH lists AS (SELECT * FROM {{order_lists}} WHERE page_index <= 5),
stops AS (
    SELECT * FROM lists
    QUALIFY count(*) FILTER (is_old) OVER (
        PARTITION BY restaurant_id ORDER BY list_position ROWS 9 PRECEDING
    ) = 10
),
seen AS (
    SELECT e.*, is_old
    FROM {{reachable_entries}} e LEFT JOIN lists USING (page_id, position)
    WHERE e.page_index <= 5 AND NOT EXISTS (
        SELECT 1 FROM stops s
        WHERE s.restaurant_id = e.restaurant_id
            AND (s.page_index, s.page_id, s.position) < (e.page_index, e.page_id, e.position)
    )
)
SELECT
    restaurant_id,
    count(DISTINCT page_id) AS pages_read,
    count(*) FILTER (NOT is_old) AS new_orders,
    count(*) FILTER (is_old) AS skipped,
    arg_max(order_id, (creation_date, order_id)) FILTER (NOT is_old) AS most_recent_order_id,
    max(creation_date) FILTER (NOT is_old) AS most_recent_date
FROM (SELECT DISTINCT restaurant_id FROM order_pages) LEFT JOIN seen USING (restaurant_id)
GROUP BY ALL
