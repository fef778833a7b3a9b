WITH tagged AS (
    SELECT s.* EXCLUDE (promotion_id), p.promotion_id, p.name
    FROM {{sales}} s LEFT JOIN promotions p ON p.promotion_id = nullif(s.promotion_id, 0)
),
baselines AS (
    SELECT restaurant_id, sum(total)::DOUBLE / count(total) AS baseline_avg_value
    FROM tagged
    WHERE promotion_id IS NULL
    GROUP BY ALL
)
SELECT
    restaurant_id,
    promotion_id,
    name AS promotion_name,
    count(*) AS orders,
    count(DISTINCT customer_id) AS customers,
    sum(total)::DOUBLE AS revenue,
    coalesce(sum(discount), 0)::DOUBLE AS discount,
    sum(total)::DOUBLE / count(total) AS avg_order_value,
    baseline_avg_value,
    sum(total)::DOUBLE / count(total) / nullif(baseline_avg_value, 0) AS value_ratio
FROM tagged JOIN baselines USING (restaurant_id)
WHERE promotion_id IS NOT NULL
GROUP BY restaurant_id, promotion_id, name, baseline_avg_value
