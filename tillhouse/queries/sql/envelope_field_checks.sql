WITH typed AS (
    SELECT
        *,
        coalesce(json_type(data, '$.' || field), 'NULL') AS kind,
        TRY_CAST(data ->> ('$.' || field) AS DOUBLE) AS number
    FROM (
        SELECT *, unnest([
            'Status', 'DeliveryType', 'OrderMethod', 'Payments', 'CustomerAddress', 'SubTotal',
            'DeliveryFee', 'ServiceCharge', 'Discount', 'Tip', 'Total', 'ReviewRating'
        ]) AS field
        FROM {{usable_fetches}}
    )
)
SELECT
    fetch_id, order_id, field,
    CASE
        WHEN field = 'CustomerAddress'
            THEN if(kind = 'NULL' AND (data -> '$.OrderMethod')::VARCHAR = '1', 'missing', NULL)
        WHEN field IN ('Status', 'DeliveryType', 'OrderMethod', 'Payments')
            THEN if(kind = 'NULL', 'missing', NULL)
        WHEN kind = 'NULL' THEN if(field IN ('SubTotal', 'Total'), 'missing', NULL)
        WHEN kind NOT IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'not_numeric'
        WHEN number < 0 OR field = 'ReviewRating' AND number NOT BETWEEN 1 AND 5 THEN 'out_of_range'
    END AS problem
FROM typed
WHERE problem IS NOT NULL
