-- Every hour that the calendar has to cover, with its trading periods.
SELECT
    hour_start,
    CASE
        WHEN hour(hour_start) BETWEEN 6 AND 10 THEN 'breakfast'
        WHEN hour(hour_start) BETWEEN 12 AND 15 THEN 'lunch'
        WHEN hour(hour_start) BETWEEN 17 AND 22 THEN 'dinner'
        ELSE 'off_hours'
    END AS day_part,
    isodow(hour_start) >= 5 AS is_weekend,
    hour_start::DATE IN (SELECT holiday_date FROM {{holidays}} WHERE is_official) AS is_holiday,
    hour(hour_start) BETWEEN 7 AND 16 OR hour(hour_start) IN (18, 19, 21) AS is_peak_hour,
    hour(hour_start) BETWEEN 6 AND 22 AS is_business_hour
FROM (
    SELECT unnest(range(
        least(TIMESTAMP '2020-01-01', date_trunc('month', min(creation_date))),
        (greatest(DATE '2026-07-01', max(creation_date)::DATE + 30) + 1)::TIMESTAMP,
        INTERVAL 1 HOUR
    )) AS hour_start
    FROM restaurant_orders
)
