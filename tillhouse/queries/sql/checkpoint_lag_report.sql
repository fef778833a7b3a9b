WITH newest AS (
    SELECT restaurant_id, order_id, creation_date
    FROM restaurant_orders
    WHERE creation_date IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY restaurant_id ORDER BY creation_date DESC, order_id DESC
    ) = 1
),
pairs AS (
    SELECT
        *,
        (last_order_date, last_order_id) AS checkpoint_pair,
        (coalesce(creation_date, '1900-01-01'), coalesce(order_id, 0)) AS newest_pair
    FROM sync_checkpoints FULL JOIN newest USING (restaurant_id)
)
SELECT
    restaurant_id,
    CASE
        WHEN last_order_id IS NULL THEN 'missing'
        WHEN checkpoint_pair = newest_pair THEN 'in_step'
        WHEN checkpoint_pair < newest_pair THEN 'behind'
        ELSE 'ahead'
    END AS state,
    last_order_id,
    last_order_date,
    order_id AS newest_order_id,
    creation_date AS newest_order_date
FROM pairs
