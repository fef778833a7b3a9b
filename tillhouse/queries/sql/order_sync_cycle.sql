WITH marked AS (
    SELECT
        *,
        year(creation_date) < 2020 OR count(*) FILTER (is_old AND is_counting) OVER (
            PARTITION BY restaurant_id ORDER BY list_position ROWS 9 PRECEDING
        ) = 10 AS stops,
        order_id IN (SELECT requested_order_id FROM {{usable_fetches}}) AS is_synced
    FROM {{order_lists}}
),
scanned AS (
    SELECT * FROM marked
    QUALIFY NOT bool_or(stops) OVER (PARTITION BY restaurant_id ORDER BY list_position)
),
counted AS (
    SELECT
        restaurant_id,
        count(*) FILTER (is_synced) AS synced,
        count(*) FILTER (NOT is_synced) AS failed,
        max({'date': creation_date, 'id': order_id}) FILTER (is_synced) AS newest
    FROM (SELECT DISTINCT restaurant_id FROM order_pages) LEFT JOIN scanned USING (restaurant_id)
    GROUP BY ALL
),
decided AS (
    SELECT
        *,
        {'date': coalesce(last_order_date, '1900-01-01'), 'id': coalesce(last_order_id, 0)} AS was,
        synced > 0 AND newest > was AS moves
    FROM counted LEFT JOIN sync_checkpoints USING (restaurant_id)
)
SELECT
    restaurant_id, synced, failed,
    if(moves, newest.id, was.id) AS last_order_id,
    if(moves, newest.date, was.date) AS last_order_date,
    coalesce(total_orders_synced, 0) + if(moves, synced, 0) AS total_orders_synced
FROM decided
