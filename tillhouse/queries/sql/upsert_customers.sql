WITH fetched AS {{fetched_customers}}
SELECT * EXCLUDE (fetch_id, fetched_at, birth_date_ms, creation_date_ms)
FROM (SELECT * FROM restaurant_customers UNION ALL BY NAME SELECT * FROM fetched)
QUALIFY row_number() OVER (
    PARTITION BY customer_id ORDER BY fetched_at DESC NULLS LAST, fetch_id DESC
) = 1
