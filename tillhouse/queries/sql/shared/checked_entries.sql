-- The entries that a scan with duplicate checks reaches, the one that stops it included.
WITH checked AS (
    SELECT
        *,
        is_old
            OR order_id IN (SELECT order_id FROM restaurant_orders)
            OR list_position > min(list_position) OVER (PARTITION BY restaurant_id, order_id)
            AS is_known
    FROM {{order_lists}}
),
marked AS (
    SELECT
        *,
        year(creation_date) < 2020 OR count(*) FILTER (is_known AND is_counting) OVER (
            PARTITION BY restaurant_id ORDER BY list_position ROWS 9 PRECEDING
        ) = 10 AS stops
    FROM checked
)
SELECT * FROM marked
QUALIFY count(*) FILTER (stops) OVER (PARTITION BY restaurant_id ORDER BY list_position)
    = stops::INTEGER
