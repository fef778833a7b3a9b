WITH contacts AS (
    SELECT customer_id, 'email' AS channel, trim(email, ' ') AS contact, restaurant_id
    FROM restaurant_customers
    WHERE is_email_marketing_allowed AND email LIKE '%@%'
    UNION ALL
    SELECT customer_id, 'sms', trim(mobile, ' '), restaurant_id
    FROM restaurant_customers
    WHERE is_sms_marketing_allowed AND regexp_matches(mobile, '[1-9]')
)
SELECT
    c.*, count(*) AS orders, sum(total)::DOUBLE AS spend, max(creation_date) AS last_order_date
FROM contacts c JOIN {{sales}} USING (customer_id)
GROUP BY ALL
HAVING count(*) >= 3 AND max(creation_date) < '2025-01-31'
