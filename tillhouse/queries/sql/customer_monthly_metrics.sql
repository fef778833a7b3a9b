SELECT
    customer_id,
    month_start,
    count(*) AS orders,
    count(DISTINCT day) AS active_days,
    sum(total)::DOUBLE AS spend,
    sum(total)::DOUBLE / count(total) AS avg_order_value,
    coalesce(sum(used_points), 0)::BIGINT AS points_used,
    count(nullif(promotion_id, 0)) AS promotion_orders,
    (sum(sum(total)) OVER history)::DOUBLE AS cumulative_spend,
    date_diff('month', lag(month_start) OVER history, month_start)::INTEGER AS months_since_previous
FROM {{sales}}
GROUP BY customer_id, month_start
WINDOW history AS (PARTITION BY customer_id ORDER BY month_start)
