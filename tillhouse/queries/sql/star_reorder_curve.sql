WITH numbered AS (
    SELECT
        restaurant_id,
        1 + count(*) OVER earlier AS order_number,
        ceil(coalesce(epoch_us(creation_date) - epoch_us(max(creation_date) OVER earlier), 0)
            / 86400e6) AS gap,
        total + coalesce(sum(total) OVER earlier, 0) AS spend,
        creation_date < max(creation_date) OVER (PARTITION BY customer_id) AS is_followed
    FROM {{sales}}
    WINDOW earlier AS (
        PARTITION BY customer_id ORDER BY creation_date
        RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 MICROSECOND PRECEDING
    )
)
SELECT
    restaurant_id, order_number, name AS restaurant_name,
    count(*) AS orders,
    count(*) FILTER (is_followed) AS followed,
    count(*) FILTER (is_followed) / count(*) AS reorder_rate,
    median(gap) AS median_gap_days,
    sum(spend)::DOUBLE / count(*) AS avg_running_spend
FROM numbered LEFT JOIN restaurants USING (restaurant_id)
GROUP BY ALL
