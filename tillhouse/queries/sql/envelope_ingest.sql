WITH fetched AS {{fetched_orders}},
ids (table_name, id, is_fetched) AS (
    SELECT 'restaurants', restaurant_id, true FROM fetched
    UNION ALL SELECT 'restaurant_customers', customer_id, true FROM fetched
    UNION ALL SELECT 'promotions', promotion_id, true FROM fetched
    UNION ALL SELECT 'customer_addresses', address_id, true FROM fetched
    UNION ALL SELECT 'restaurant_orders', order_id, true FROM fetched
    UNION ALL SELECT 'order_payments', payment_id, true FROM {{fetched_payments}}
    UNION ALL SELECT 'restaurants', restaurant_id, false FROM restaurants
    UNION ALL SELECT 'restaurant_customers', customer_id, false FROM restaurant_customers
    UNION ALL SELECT 'promotions', promotion_id, false FROM promotions
    UNION ALL SELECT 'customer_addresses', address_id, false FROM customer_addresses
    UNION ALL SELECT 'restaurant_orders', order_id, false FROM restaurant_orders
    UNION ALL SELECT 'order_payments', payment_id, false FROM order_payments
),
merged AS (
    SELECT table_name, id, bool_or(is_fetched) AS yielded, bool_or(NOT is_fetched) AS was_stored
    FROM ids
    WHERE id IS NOT NULL
    GROUP BY ALL
)
SELECT
    table_name,
    count(*) FILTER (NOT was_stored) AS inserted,
    count(*) FILTER (yielded AND was_stored) AS updated,
    count(*) FILTER (NOT yielded) AS kept,
    count(id) AS rows_after
FROM unnest([
    'restaurants', 'restaurant_customers', 'promotions',
    'customer_addresses', 'restaurant_orders', 'order_payments'
]) AS names(table_name)
LEFT JOIN merged USING (table_name)
GROUP BY ALL
