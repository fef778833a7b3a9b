-- The order that each usable fetch holds.
SELECT
    fetch_id, fetched_at, order_id, restaurant_id, customer_id, creation_date,
    TRY_CAST(regexp_extract(data -> '$.Promotion.ID', '^-?\d+$') AS BIGINT) AS promotion_id,
    TRY_CAST(regexp_extract(data -> '$.CustomerAddress.ID', '^-?\d+$') AS BIGINT)
        AS sent_address_id,
    TRY_CAST(regexp_extract(data ->> '$.OrderDate', '^/Date\((-?\d+)\)/$', 1) AS BIGINT)
        AS order_date_ms,
    epoch_ms(if(order_date_ms BETWEEN -62135596800000 AND 253402300799999, order_date_ms, NULL))
        AS order_date,
    TRY_CAST(regexp_extract(data -> '$.DeliveryType', '^-?\d+$') AS INTEGER) AS delivery_type,
    TRY_CAST(regexp_extract(data -> '$.OrderMethod', '^-?\d+$') AS INTEGER) AS order_method,
    TRY_CAST(regexp_extract(data -> '$.DeliveryOptionType', '^-?\d+$') AS INTEGER)
        AS delivery_option_type,
    TRY_CAST(regexp_extract(data -> '$.Status', '^-?\d+$') AS INTEGER) AS status,
    TRY_CAST(regexp_extract(data -> '$.PaymentStatus', '^-?\d+$') AS INTEGER) AS payment_status,
    TRY_CAST((data -> '$.SubTotal')::VARCHAR AS DECIMAL(18, 2)) AS sub_total,
    TRY_CAST((data -> '$.DeliveryFee')::VARCHAR AS DECIMAL(18, 2)) AS delivery_fee,
    TRY_CAST((data -> '$.ServiceCharge')::VARCHAR AS DECIMAL(18, 2)) AS service_charge,
    coalesce(TRY_CAST((data -> '$.LineItemDiscount')::VARCHAR AS DECIMAL(18, 2)), 0)
        AS line_item_discount,
    coalesce(TRY_CAST((data -> '$.Discount')::VARCHAR AS DECIMAL(18, 2)), 0) AS discount,
    coalesce(TRY_CAST((data -> '$.Tip')::VARCHAR AS DECIMAL(18, 2)), 0) AS tip,
    TRY_CAST((data -> '$.Total')::VARCHAR AS DECIMAL(18, 2)) AS total,
    coalesce(TRY_CAST((data -> '$.TotalPaid')::VARCHAR AS DECIMAL(18, 2)), 0) AS total_paid,
    coalesce(TRY_CAST((data -> '$.TotalBalance')::VARCHAR AS DECIMAL(18, 2)), 0) AS total_balance,
    coalesce(TRY_CAST(regexp_extract(data -> '$.UsedPoints', '^-?\d+$') AS INTEGER), 0)
        AS used_points,
    TRY_CAST(regexp_extract(data -> '$.NumberOfOrders', '^-?\d+$') AS INTEGER) AS number_of_orders,
    if(json_type(data, '$.Phone') = 'VARCHAR', data ->> '$.Phone', NULL) AS phone,
    TRY_CAST(regexp_extract(data -> '$.ReviewRating', '^-?\d+$') AS INTEGER) AS review_rating,
    if(json_type(data, '$.ReviewMessage') = 'VARCHAR', data ->> '$.ReviewMessage', NULL)
        AS review_message,
    if(order_method = 1, sent_address_id, NULL) AS address_id
FROM {{usable_fetches}}
