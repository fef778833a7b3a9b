SELECT order_id, o.customer_id, creation_date, customer_key, email, is_email_marketing_allowed
FROM restaurant_orders o
LEFT JOIN customer_versions v
    ON v.customer_id = o.customer_id
    AND effective_date <= creation_date
    AND creation_date < coalesce(expiration_date, 'infinity')
WHERE creation_date IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY effective_date DESC, customer_key DESC) = 1
