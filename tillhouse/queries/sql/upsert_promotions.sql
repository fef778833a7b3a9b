SELECT * EXCLUDE (fetch_id, fetched_at)
    REPLACE (min_sub_total::DOUBLE AS min_sub_total, discount_amount::DOUBLE AS discount_amount)
FROM (SELECT * FROM promotions UNION ALL BY NAME SELECT * FROM {{fetched_promotions}})
WHERE promotion_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY promotion_id ORDER BY fetched_at DESC NULLS LAST, fetch_id DESC
) = 1
