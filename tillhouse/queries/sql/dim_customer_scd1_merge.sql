WITH profiles AS {{customer_profiles}}
SELECT
    customer_id, customer_key AS stored_key, customer_key, v.restaurant_id,
    p.full_name, p.email, p.mobile, p.birth_date,
    p.is_email_marketing_allowed, p.is_sms_marketing_allowed,
    effective_date, expiration_date, is_current,
    lifetime_order_count, lifetime_order_value::DOUBLE AS lifetime_order_value
FROM customer_versions v JOIN profiles p USING (customer_id)
WHERE is_current
UNION ALL
SELECT customer_id, customer_key, * EXCLUDE (customer_id), NULL, NULL
FROM customer_versions
WHERE NOT is_current OR customer_id NOT IN (SELECT customer_id FROM profiles)
UNION ALL
SELECT
    customer_id,
    NULL,
    (SELECT coalesce(max(customer_key), 0) FROM customer_versions)
        + row_number() OVER (ORDER BY customer_id),
    restaurant_id, full_name, email, mobile, birth_date,
    is_email_marketing_allowed, is_sms_marketing_allowed,
    TIMESTAMP '2025-07-01', NULL, true, lifetime_order_count, lifetime_order_value::DOUBLE
FROM profiles
WHERE customer_id NOT IN (SELECT customer_id FROM customer_versions WHERE is_current)
