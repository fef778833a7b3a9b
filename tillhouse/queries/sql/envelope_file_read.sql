SELECT
    fetch_id, fetched_at, order_id, restaurant_id,
    if(json_type(data, '$.Restaurant.Name') = 'VARCHAR', data ->> '$.Restaurant.Name', NULL)
        AS restaurant_name,
    customer_id,
    TRY_CAST(regexp_extract(data -> '$.Promotion.ID', '^-?\d+$') AS BIGINT) AS promotion_id,
    creation_date,
    TRY_CAST((data -> '$.Total')::VARCHAR AS DECIMAL(18, 2))::DOUBLE AS total,
    if(json_type(data, '$.ReviewMessage') = 'VARCHAR', data ->> '$.ReviewMessage', NULL)
        AS review_message,
    coalesce(json_array_length(data, '$.Payments'), 0)::INTEGER AS payment_count
FROM {{usable_fetches}}
