WITH candidates AS (
    SELECT DISTINCT
        restaurant_id, fetched_at::DATE AS cycle_day, {'date': creation_date, 'id': order_id} AS pair
    FROM {{usable_fetches}}
),
cycles AS (
    SELECT
        restaurant_id,
        cycle_day,
        greatest(
            {'date': coalesce(last_order_date, '1900-01-01'), 'id': coalesce(last_order_id, 0)},
            (
                SELECT max(pair) FROM candidates c
                WHERE c.restaurant_id = days.restaurant_id AND c.cycle_day < days.cycle_day
            )
        ) AS was
    FROM (SELECT DISTINCT restaurant_id, cycle_day FROM candidates) days
    LEFT JOIN sync_checkpoints USING (restaurant_id)
)
SELECT
    restaurant_id,
    cycle_day,
    count(*) FILTER (pair > was) AS accepted,
    count(*) FILTER (pair <= was) AS skipped,
    max(greatest(pair, was)).id AS last_order_id,
    max(greatest(pair, was)).date AS last_order_date
FROM candidates JOIN cycles USING (restaurant_id, cycle_day)
GROUP BY ALL
