SELECT
    customer_id,
    count(*) AS lifetime_order_count,
    coalesce(sum(total), 0)::DOUBLE AS lifetime_order_value,
    max(creation_date) AS last_order_date,
    CASE
        WHEN count(*) >= 24 AND sum(total) >= 49.995 * count(*) THEN 'VIP'
        WHEN count(*) >= 12 THEN 'Regular'
        WHEN count(*) >= 3 THEN 'Occasional'
        ELSE 'New'
    END AS customer_segment
FROM {{merged_orders}}
GROUP BY customer_id
