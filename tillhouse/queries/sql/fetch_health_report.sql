SELECT
    requested_by AS restaurant_id,
    fetched_at::DATE AS day,
    count(*) AS fetches,
    count(reason) AS failed_fetches,
    count(DISTINCT requested_order_id) AS orders,
    count(DISTINCT requested_order_id) FILTER (NOT is_resolved) AS unresolved_orders,
    count(*) FILTER (reason IS NULL AND fetched_at > creation_date + INTERVAL 24 HOURS)
        AS late_fetches
FROM (
    SELECT *, bool_or(reason IS NULL) OVER (PARTITION BY requested_order_id) AS is_resolved
    FROM {{fetches}}
)
GROUP BY 1, 2
