SELECT
    restaurant_id,
    payment_status,
    CASE
        WHEN days_old > 90 THEN '91+'
        WHEN days_old > 30 THEN '31-90'
        WHEN days_old > 7 THEN '8-30'
        WHEN days_old <= 7 THEN '0-7'
        ELSE 'undated'
    END AS age_band,
    count(*) AS orders,
    count(DISTINCT customer_id) AS customers,
    sum(total_balance)::DOUBLE AS balance,
    min(creation_date) AS oldest_order_date
FROM (SELECT *, DATE '2025-05-01' - creation_date::DATE AS days_old FROM restaurant_orders)
WHERE total_balance > 0
GROUP BY ALL
