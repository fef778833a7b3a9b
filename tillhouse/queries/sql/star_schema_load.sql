WITH loadable AS (SELECT * FROM {{screened_orders}} WHERE reason IS NULL),
sales AS {{sales}}
SELECT 'dim_datetime' AS table_name, count(*) AS row_count, NULL::DOUBLE AS amount
FROM {{calendar_hours}}
UNION ALL SELECT 'dim_restaurant', count(*), NULL FROM restaurants
UNION ALL SELECT 'dim_customer', count(*), NULL FROM restaurant_customers
UNION ALL SELECT 'dim_promotion', count(*), NULL FROM promotions WHERE promotion_id <> 0
UNION ALL
SELECT 'dim_payment_method', count(DISTINCT (restaurant_id, payment_method_id)), NULL
FROM order_payments
WHERE payment_method_id IS NOT NULL
UNION ALL SELECT 'fact_orders', count(*), coalesce(sum(total), 0) FROM loadable
UNION ALL
SELECT 'fact_payments', count(*), coalesce(sum(amount), 0)
FROM order_payments SEMI JOIN loadable USING (order_id)
WHERE payment_method_id IS NOT NULL AND sub_total IS NOT NULL
    AND amount IS NOT NULL AND status IS NOT NULL
UNION ALL SELECT 'fact_customer_metrics', count(*), NULL FROM sales
UNION ALL
SELECT 'fact_restaurant_metrics', count(DISTINCT (restaurant_id, day)), coalesce(sum(total), 0)
FROM sales
