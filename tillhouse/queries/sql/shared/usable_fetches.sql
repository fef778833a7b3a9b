-- The fetches that can be loaded.
SELECT * EXCLUDE (creation_date_ms) FROM {{fetches}} WHERE reason IS NULL
