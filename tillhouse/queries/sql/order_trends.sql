WITH periods AS (
    SELECT
        restaurant_id,
        grain,
        date_trunc(grain, day)::DATE AS period_start,
        count(*) AS orders,
        count(DISTINCT customer_id) AS customers,
        sum(total)::DOUBLE AS revenue,
        sum(total)::DOUBLE / count(total) AS avg_order_value
    FROM (SELECT *, unnest(['day', 'week', 'month']) AS grain FROM {{sales}})
    GROUP BY ALL
)
SELECT
    p.*,
    coalesce(b.revenue, 0) AS previous_revenue,
    p.revenue / nullif(b.revenue, 0) AS revenue_ratio
FROM periods p
LEFT JOIN periods b
    ON b.restaurant_id = p.restaurant_id
    AND b.grain = p.grain
    AND (b.period_start + ('1 ' || b.grain)::INTERVAL)::DATE = p.period_start
