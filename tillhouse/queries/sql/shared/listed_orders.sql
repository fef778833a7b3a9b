-- Each order listed since 2020 under its latest listed date, with its restaurant's checkpoint.
SELECT listed.*, last_order_date, last_order_id
FROM (
    SELECT restaurant_id, order_id, max(creation_date) AS creation_date
    FROM {{entries}}
    WHERE order_id IS NOT NULL
    GROUP BY ALL
) listed
LEFT JOIN sync_checkpoints USING (restaurant_id)
WHERE creation_date >= TIMESTAMP '2020-01-01'
