-- Each element of each usable fetch's payments.
SELECT
    fetch_id, fetched_at, envelope_order_id, restaurant_id, creation_date, place,
    TRY_CAST(regexp_extract(data -> '$.ID', '^-?\d+$') AS BIGINT) AS payment_id,
    TRY_CAST(regexp_extract(data -> '$.OrderID', '^-?\d+$') AS BIGINT) AS order_id,
    TRY_CAST(regexp_extract(data -> '$.PaymentMethodID', '^-?\d+$') AS BIGINT) AS payment_method_id,
    TRY_CAST(regexp_extract(data -> '$.PaymentMethodType', '^-?\d+$') AS INTEGER)
        AS payment_method_type,
    if(json_type(data, '$.PaymentMethodName') = 'VARCHAR', data ->> '$.PaymentMethodName', NULL)
        AS payment_method_name,
    TRY_CAST((data -> '$.SubTotal')::VARCHAR AS DECIMAL(18, 2)) AS sub_total,
    TRY_CAST((data -> '$.ExtraCharge')::VARCHAR AS DECIMAL(18, 2)) AS extra_charge,
    coalesce(TRY_CAST((data -> '$.Discount')::VARCHAR AS DECIMAL(18, 2)), 0) AS discount,
    coalesce(TRY_CAST((data -> '$.Tax')::VARCHAR AS DECIMAL(18, 2)), 0) AS tax,
    coalesce(TRY_CAST((data -> '$.Tip')::VARCHAR AS DECIMAL(18, 2)), 0) AS tip,
    TRY_CAST((data -> '$.Amount')::VARCHAR AS DECIMAL(18, 2)) AS amount,
    TRY_CAST(regexp_extract(data -> '$.Status', '^-?\d+$') AS INTEGER) AS status
FROM (
    SELECT
        fetch_id, fetched_at, order_id AS envelope_order_id, restaurant_id, creation_date,
        unnest(json_extract(f.data, '$.Payments[*]')) AS data,
        generate_subscripts(json_extract(f.data, '$.Payments[*]'), 1) AS place
    FROM {{usable_fetches}} f
)
