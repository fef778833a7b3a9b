-- The orders that have a date and a total.
SELECT *, creation_date::DATE AS day, date_trunc('month', creation_date)::DATE AS month_start
FROM restaurant_orders
WHERE creation_date IS NOT NULL AND total IS NOT NULL
