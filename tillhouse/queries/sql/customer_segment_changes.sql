WITH segments AS (
    SELECT
        order_id, customer_id, creation_date,
        row_number() OVER history AS order_number,
        CASE
            WHEN order_number >= 24 AND sum(total) OVER history >= 49.995 * order_number THEN 'VIP'
            WHEN order_number >= 12 THEN 'Regular'
            WHEN order_number >= 3 THEN 'Occasional'
            ELSE 'New'
        END AS to_segment
    FROM {{sales}}
    WINDOW history AS (PARTITION BY customer_id ORDER BY creation_date, order_id)
)
SELECT
    order_id, customer_id, creation_date, order_number,
    lag(to_segment) OVER (PARTITION BY customer_id ORDER BY order_number) AS from_segment,
    to_segment
FROM segments
QUALIFY from_segment <> to_segment
