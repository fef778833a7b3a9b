-- The stored orders, replaced by or extended with the fetched ones.
WITH latest AS {{latest_orders}}
SELECT * FROM restaurant_orders ANTI JOIN latest USING (order_id)
UNION ALL BY NAME
SELECT * EXCLUDE (fetch_id, fetched_at, sent_address_id, order_date_ms) FROM latest
