-- Each distinct fetch with the header of its body and, if it is unusable, the reason.
SELECT
    fetch_id,
    fetched_at,
    requested_by,
    requested_order_id,
    data,
    TRY_CAST(regexp_extract(data -> '$.ID', '^-?\d+$') AS BIGINT) AS order_id,
    TRY_CAST(regexp_extract(data -> '$.Restaurant.ID', '^-?\d+$') AS BIGINT) AS restaurant_id,
    TRY_CAST(regexp_extract(data -> '$.Customer.ID', '^-?\d+$') AS BIGINT) AS customer_id,
    TRY_CAST(regexp_extract(data ->> '$.CreationDate', '^/Date\((-?\d+)\)/$', 1) AS BIGINT)
        AS creation_date_ms,
    epoch_ms(if(creation_date_ms BETWEEN -62135596800000 AND 253402300799999, creation_date_ms, NULL))
        AS creation_date,
    CASE
        WHEN json_type(document) IS DISTINCT FROM 'OBJECT' THEN 'unreadable'
        WHEN (document -> '$.ErrorCode')::VARCHAR IS DISTINCT FROM '0' THEN 'api_error'
        WHEN json_type(data) IS DISTINCT FROM 'OBJECT' THEN 'no_data'
        WHEN order_id IS NULL OR restaurant_id IS NULL OR customer_id IS NULL THEN 'missing_id'
        WHEN creation_date IS NULL THEN 'bad_date'
    END AS reason
FROM (
    SELECT DISTINCT
        fetch_id,
        fetched_at,
        restaurant_id AS requested_by,
        order_id AS requested_order_id,
        if(json_valid(body), body, NULL)::JSON AS document,
        document -> '$.Data' AS data
    FROM order_envelopes
)
