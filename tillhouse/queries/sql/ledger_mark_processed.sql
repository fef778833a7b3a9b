SELECT order_id, fact_type, count(*) AS marks, min(processed_date) AS processed_date, false AS added
FROM processed_orders
GROUP BY order_id, fact_type
UNION ALL
SELECT order_id, fact_type, 1, TIMESTAMP '2025-07-01', true
FROM (SELECT order_id, unnest(['restaurant_metrics', 'customer_metrics']) AS fact_type FROM {{sales}})
ANTI JOIN processed_orders USING (order_id, fact_type)
