WITH days AS (SELECT restaurant_id, day, sum(total) AS spend FROM {{sales}} GROUP BY ALL)
SELECT
    d.restaurant_id,
    d.day,
    d.spend::DOUBLE AS revenue,
    sum(if(d.day - b.day < 7, b.spend, 0))::DOUBLE AS revenue_7d,
    sum(if(d.day - b.day < 28, b.spend, 0))::DOUBLE AS revenue_28d,
    sum(if(b.day >= date_trunc('month', d.day), b.spend, 0))::DOUBLE AS month_to_date,
    sum(if(year(b.day) = year(d.day), b.spend, 0))::DOUBLE AS year_to_date,
    sum(if(d.day - b.day = 364, b.spend, 0))::DOUBLE AS revenue_year_ago
FROM days d JOIN days b ON b.restaurant_id = d.restaurant_id AND b.day <= d.day
GROUP BY d.restaurant_id, d.day, d.spend
