SELECT
    hour_start,
    strftime(hour_start, '%Y%m%d%H%M')::BIGINT AS datetime_key,
    hour_start::DATE AS calendar_date,
    year(hour_start)::INTEGER AS year,
    quarter(hour_start)::INTEGER AS quarter,
    month(hour_start)::INTEGER AS month,
    week(hour_start)::INTEGER AS week,
    day(hour_start)::INTEGER AS day,
    hour(hour_start)::INTEGER AS hour,
    minute(hour_start)::INTEGER AS minute,
    isodow(hour_start)::INTEGER AS day_of_week,
    strftime(hour_start, '%Y%m')::INTEGER AS year_month,
    strftime(hour_start, '%Y-%m') AS year_month_label,
    strftime(hour_start, '%b') AS month_name,
    strftime(hour_start, '%a') AS day_name,
    day_part, is_weekend, is_holiday, is_peak_hour, is_business_hour
FROM {{calendar_hours}}
