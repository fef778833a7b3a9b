WITH screened AS MATERIALIZED (SELECT * FROM {{screened_orders}}),
fetched AS MATERIALIZED (SELECT * FROM {{fetched_orders}}),
elements AS MATERIALIZED (SELECT * FROM {{fetched_payments}}),
recovered_orders AS (
    SELECT order_id, total
    FROM (
        SELECT * FROM fetched
        UNION ALL BY NAME
        SELECT * FROM restaurant_orders ANTI JOIN fetched USING (order_id)
    )
    WHERE restaurant_id IN (SELECT restaurant_id FROM restaurants UNION SELECT restaurant_id FROM fetched)
        AND customer_id IN (
            SELECT customer_id FROM restaurant_customers UNION SELECT customer_id FROM fetched
        )
        AND COLUMNS(['creation_date', 'status', 'delivery_type', 'order_method', 'sub_total', 'total'])
            IS NOT NULL
        AND coalesce(length(review_message), 0) <= 1000
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY fetch_id) = 1
),
recovered_payments AS (
    SELECT payment_id, amount AS recovered
    FROM (
        SELECT * FROM elements
        UNION ALL BY NAME
        SELECT * FROM order_payments ANTI JOIN elements USING (payment_id)
    )
    WHERE order_id IN (
            SELECT order_id FROM screened WHERE reason IS NULL
            UNION SELECT order_id FROM recovered_orders
        )
        AND COLUMNS(['payment_method_id', 'sub_total', 'amount', 'status']) IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY payment_id ORDER BY fetch_id, place DESC) = 1
),
rejects AS (
    SELECT 'order' AS kind, order_id AS record_id, reason, r.total AS amount
    FROM screened LEFT JOIN recovered_orders r USING (order_id)
    UNION ALL
    SELECT
        'payment', payment_id,
        CASE
            WHEN (order_id IN (SELECT order_id FROM screened WHERE reason IS NULL)) IS NOT TRUE
                THEN 'no_order_fact'
            WHEN payment_method_id IS NULL OR sub_total IS NULL OR amount IS NULL OR status IS NULL
                THEN 'missing_value'
        END,
        recovered
    FROM order_payments LEFT JOIN recovered_payments USING (payment_id)
)
SELECT kind, record_id, reason, amount IS NOT NULL AS loaded, amount::DOUBLE AS amount
FROM rejects
WHERE reason IS NOT NULL
