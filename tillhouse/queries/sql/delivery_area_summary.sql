SELECT
    restaurant_id,
    if(regexp_full_match(code, '[A-Za-z0-9]{5,7}'), upper(left(code, -3)), 'unknown') AS district,
    count(*) AS orders,
    count(DISTINCT customer_id) AS customers,
    sum(total)::DOUBLE AS revenue,
    sum(delivery_fee)::DOUBLE / count(delivery_fee) AS avg_delivery_fee
FROM {{sales}}
LEFT JOIN (
    SELECT address_id, replace(postal_code, ' ', '') AS code FROM customer_addresses
) USING (address_id)
WHERE delivery_type = 1
GROUP BY ALL
