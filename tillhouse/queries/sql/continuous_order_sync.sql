WITH facts AS (
    SELECT order_id, status AS fact_status, total::DOUBLE AS fact_total
    FROM {{fetched_orders}}
    WHERE status IS NOT NULL AND delivery_type IS NOT NULL AND order_method IS NOT NULL
        AND sub_total IS NOT NULL AND total IS NOT NULL
        AND coalesce(length(review_message), 0) <= 1000
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY fetch_id) = 1
)
SELECT
    order_id, restaurant_id, customer_id, creation_date, status, total::DOUBLE AS total,
    fact_status, fact_total
FROM {{latest_orders}} LEFT JOIN facts USING (order_id)
