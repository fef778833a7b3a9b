SELECT fetch_id, requested_by AS restaurant_id, requested_order_id AS order_id, fetched_at, reason
FROM {{fetches}}
WHERE reason IS NOT NULL
