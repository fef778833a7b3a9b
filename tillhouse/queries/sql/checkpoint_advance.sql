WITH batch AS (
    SELECT restaurant_id, count(*) AS n, max({'date': creation_date, 'id': order_id}) AS newest
    FROM {{latest_orders}}
    GROUP BY ALL
),
decided AS (
    SELECT
        *,
        {'date': coalesce(last_order_date, '1900-01-01'), 'id': coalesce(last_order_id, 0)} AS was,
        last_order_id IS NULL AS created,
        n IS NOT NULL AND newest > was AS advanced
    FROM batch FULL JOIN sync_checkpoints USING (restaurant_id)
)
SELECT
    restaurant_id,
    if(advanced, newest.id, was.id) AS last_order_id,
    if(advanced, newest.date, was.date) AS last_order_date,
    coalesce(total_orders_synced, 0) + if(advanced, n, 0) AS total_orders_synced,
    created,
    advanced
FROM decided
