SELECT
    restaurant_id,
    CASE grouping(year, quarter, month)
        WHEN 0 THEN 'month' WHEN 1 THEN 'quarter' WHEN 3 THEN 'year' ELSE 'all'
    END AS level,
    year, quarter, month,
    count(*) AS orders,
    count(DISTINCT customer_id) AS customers,
    sum(total)::DOUBLE AS revenue,
    coalesce(sum(discount), 0)::DOUBLE AS discount
FROM (
    SELECT *, year(day)::INTEGER AS year, quarter(day)::INTEGER AS quarter, month(day)::INTEGER AS month
    FROM {{sales}}
)
GROUP BY ROLLUP (restaurant_id), ROLLUP (year, quarter, month)
HAVING count(*) > 0
