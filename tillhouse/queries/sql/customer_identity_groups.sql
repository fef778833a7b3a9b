WITH RECURSIVE contacts AS (
    SELECT customer_id, lower(trim(email, ' ')) AS contact
    FROM restaurant_customers
    WHERE email LIKE '%@%'
    UNION ALL
    SELECT customer_id, regexp_replace(mobile, '[^0-9]', '', 'g')
    FROM restaurant_customers
    WHERE regexp_matches(mobile, '[1-9]')
),
spokes AS (SELECT customer_id, min(customer_id) OVER (PARTITION BY contact) AS hub FROM contacts),
links (a, b) AS (SELECT customer_id, hub FROM spokes UNION SELECT hub, customer_id FROM spokes),
reached (customer_id, origin) AS (
    SELECT customer_id, customer_id FROM restaurant_customers
    UNION
    SELECT b, origin FROM reached JOIN links ON a = customer_id WHERE b > origin
),
members AS (SELECT customer_id, min(origin) AS group_id FROM reached GROUP BY ALL)
SELECT
    customer_id,
    group_id,
    count(*) OVER person AS group_size,
    (sum(lifetime_order_count) OVER person)::BIGINT AS group_orders,
    (sum(lifetime_order_value) OVER person)::DOUBLE AS group_value
FROM members JOIN {{customer_profiles}} USING (customer_id)
WINDOW person AS (PARTITION BY group_id)
