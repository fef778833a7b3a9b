-- The entries that a scan with duplicate checks finds new before it stops.
SELECT restaurant_id, order_id, creation_date, list_position
FROM {{checked_entries}}
WHERE NOT is_known AND NOT stops
