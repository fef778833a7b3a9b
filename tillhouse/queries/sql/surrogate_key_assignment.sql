SELECT
    customer_id,
    coalesce(
        known_key,
        (SELECT coalesce(max(customer_key), 0) FROM customer_versions)
            + row_number() OVER (PARTITION BY known_key IS NULL ORDER BY customer_id)
    ) AS customer_key,
    known_key IS NULL AS is_new
FROM restaurant_customers
LEFT JOIN (
    SELECT customer_id, max(customer_key) AS known_key
    FROM customer_versions
    WHERE is_current
    GROUP BY ALL
) USING (customer_id)
