SELECT
    *,
    (SELECT count(*) FROM restaurant_orders WHERE creation_date::DATE = holiday_date) AS orders
FROM {{holidays}}
WHERE year(holiday_date) >= (SELECT year(min(creation_date)) FROM restaurant_orders)
    AND year(holiday_date) <= (SELECT year(max(creation_date)) FROM restaurant_orders)
