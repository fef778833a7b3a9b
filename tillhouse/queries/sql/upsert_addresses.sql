SELECT * EXCLUDE (fetch_id, fetched_at)
FROM (SELECT * FROM customer_addresses UNION ALL BY NAME SELECT * FROM {{fetched_addresses}})
WHERE address_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY address_id ORDER BY fetched_at DESC NULLS LAST, fetch_id DESC
) = 1
