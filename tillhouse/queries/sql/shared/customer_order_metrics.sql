-- Each sale with the customer's totals of that day and their strictly earlier sales.
SELECT
    order_id, customer_id, restaurant_id, day, daily_orders, daily_spend, points_used,
    n AS running_order_count,
    spend::DOUBLE AS running_total_spend,
    sign(spend) * ((abs(spend * 200)::HUGEINT + n) // (2 * n)) / 100 AS running_avg_order_value,
    coalesce((epoch_us(creation_date) - epoch_us(latest) + 86399999999) // 86400000000, 0)::INTEGER
        AS days_since_last_order,
    if(n = 1, 0, (date_sub('day', earliest, creation_date) * 200 + n - 1) // (2 * n - 2) / 100)
        AS order_frequency_days
FROM (
    SELECT
        *,
        count(*) OVER same_day AS daily_orders,
        (sum(total) OVER same_day)::DOUBLE AS daily_spend,
        (sum(coalesce(used_points, 0)) OVER same_day)::BIGINT AS points_used,
        count(*) OVER earlier + 1 AS n,
        coalesce(sum(total) OVER earlier, 0) + total AS spend,
        min(creation_date) OVER earlier AS earliest,
        max(creation_date) OVER earlier AS latest
    FROM {{sales}}
    WINDOW
        same_day AS (PARTITION BY customer_id, day),
        earlier AS (
            PARTITION BY customer_id ORDER BY epoch_us(creation_date)
            RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
        )
)
