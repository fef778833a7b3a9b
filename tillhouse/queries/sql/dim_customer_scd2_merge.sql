WITH compared AS (
    SELECT
        v.*,
        is_current AND c.customer_id IS NOT NULL AND (
            customer_key < max(customer_key) FILTER (is_current) OVER (PARTITION BY v.customer_id)
            OR v.full_name IS DISTINCT FROM c.full_name
            OR v.email IS DISTINCT FROM c.email
            OR v.mobile IS DISTINCT FROM c.mobile
            OR v.birth_date IS DISTINCT FROM c.birth_date
            OR v.is_email_marketing_allowed IS DISTINCT FROM c.is_email_marketing_allowed
            OR v.is_sms_marketing_allowed IS DISTINCT FROM c.is_sms_marketing_allowed
        ) AS closes
    FROM customer_versions v LEFT JOIN restaurant_customers c USING (customer_id)
)
SELECT
    customer_id, customer_key AS stored_key, customer_key, restaurant_id,
    full_name, email, mobile, birth_date, is_email_marketing_allowed, is_sms_marketing_allowed,
    effective_date,
    if(closes, TIMESTAMP '2025-07-01', expiration_date) AS expiration_date,
    is_current AND NOT closes AS is_current
FROM compared
UNION ALL
SELECT
    customer_id,
    NULL,
    (SELECT coalesce(max(customer_key), 0) FROM customer_versions)
        + row_number() OVER (ORDER BY customer_id),
    restaurant_id, full_name, email, mobile, birth_date,
    is_email_marketing_allowed, is_sms_marketing_allowed, TIMESTAMP '2025-07-01', NULL, true
FROM restaurant_customers
WHERE customer_id NOT IN (SELECT customer_id FROM compared WHERE is_current AND NOT closes)
