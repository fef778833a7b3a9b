SELECT
    e.restaurant_id,
    e.order_id,
    first_listed_at,
    min(f.fetched_at) FILTER (reason IS NULL) AS detail_at,
    if(detail_at IS NOT NULL, 'matched', if(count(fetch_id) > 0, 'failed', 'waiting')) AS state
FROM (
    SELECT restaurant_id, order_id, min(fetched_at) AS first_listed_at
    FROM {{entries}}
    WHERE order_id IS NOT NULL
    GROUP BY ALL
) e
LEFT JOIN {{fetches}} f ON requested_by = e.restaurant_id AND requested_order_id = e.order_id
GROUP BY 1, 2, 3
