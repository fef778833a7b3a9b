-- The customer that each usable fetch holds.
SELECT
    fetch_id, fetched_at, customer_id, restaurant_id,
    if(json_type(data, '$.Customer.FullName') = 'VARCHAR', data ->> '$.Customer.FullName', NULL)
        AS full_name,
    if(json_type(data, '$.Customer.Email') = 'VARCHAR', data ->> '$.Customer.Email', NULL) AS email,
    if(json_type(data, '$.Customer.Mobile') = 'VARCHAR', data ->> '$.Customer.Mobile', NULL)
        AS mobile,
    TRY_CAST(regexp_extract(data ->> '$.Customer.BirthDate', '^/Date\((-?\d+)\)/$', 1) AS BIGINT)
        AS birth_date_ms,
    epoch_ms(if(birth_date_ms BETWEEN -62135596800000 AND 253402300799999, birth_date_ms, NULL))
        AS birth_date,
    TRY_CAST(regexp_extract(data -> '$.Customer.IsEmailMarketingAllowed', '^(true|false)$') AS BOOLEAN)
        AS is_email_marketing_allowed,
    TRY_CAST(regexp_extract(data -> '$.Customer.IsSmsMarketingAllowed', '^(true|false)$') AS BOOLEAN)
        AS is_sms_marketing_allowed,
    TRY_CAST(regexp_extract(data -> '$.Customer.Points', '^-?\d+$') AS INTEGER) AS points,
    TRY_CAST(regexp_extract(data -> '$.Customer.Status', '^-?\d+$') AS INTEGER) AS status,
    TRY_CAST(regexp_extract(data ->> '$.Customer.CreationDate', '^/Date\((-?\d+)\)/$', 1) AS BIGINT)
        AS creation_date_ms,
    epoch_ms(if(creation_date_ms BETWEEN -62135596800000 AND 253402300799999, creation_date_ms, NULL))
        AS creation_date,
    TRY_CAST(regexp_extract(data -> '$.NumberOfOrders', '^-?\d+$') AS INTEGER) AS order_count
FROM {{usable_fetches}}
