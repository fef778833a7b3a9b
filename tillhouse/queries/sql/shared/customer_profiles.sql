-- Each stored customer with lifetime metrics, age group and segment.
SELECT
    c.*,
    coalesce(o.n, 0) AS lifetime_order_count,
    coalesce(o.spend, 0) AS lifetime_order_value,
    coalesce(sign(o.spend) * ((abs(o.spend * 200)::HUGEINT + o.n) // (2 * o.n)), 0) / 100
        AS average_order_value,
    first_order_date,
    last_order_date,
    coalesce(date_sub('day', first_order_date, last_order_date), 0)::INTEGER AS customer_tenure_days,
    CASE
        WHEN o.n >= 24 AND average_order_value >= 50 THEN 'VIP'
        WHEN o.n >= 12 THEN 'Regular'
        WHEN o.n >= 3 THEN 'Occasional'
        ELSE 'New'
    END AS customer_segment,
    date_sub('day', birth_date, TIMESTAMP '2025-07-01') // 365 AS years_old,
    CASE
        WHEN years_old < 18 THEN 'Under 18'
        WHEN years_old <= 24 THEN '18-24'
        WHEN years_old <= 34 THEN '25-34'
        WHEN years_old <= 44 THEN '35-44'
        WHEN years_old <= 54 THEN '45-54'
        WHEN years_old >= 55 THEN '55+'
        ELSE 'Unknown'
    END AS age_group
FROM restaurant_customers c
LEFT JOIN (
    SELECT
        customer_id,
        count(*) AS n,
        sum(total) AS spend,
        min(creation_date) AS first_order_date,
        max(creation_date) AS last_order_date
    FROM restaurant_orders
    GROUP BY ALL
) o USING (customer_id)
