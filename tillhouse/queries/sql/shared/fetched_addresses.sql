-- The address that each usable fetch of a delivery order holds.
SELECT
    fetch_id, fetched_at, restaurant_id,
    TRY_CAST(regexp_extract(data -> '$.CustomerAddress.ID', '^-?\d+$') AS BIGINT) AS address_id,
    TRY_CAST(regexp_extract(data -> '$.CustomerAddress.CustomerID', '^-?\d+$') AS BIGINT)
        AS customer_id,
    TRY_CAST(regexp_extract(data -> '$.CustomerAddress.AddressType', '^-?\d+$') AS INTEGER)
        AS address_type,
    if(json_type(data, '$.CustomerAddress.Street1') = 'VARCHAR', data ->> '$.CustomerAddress.Street1', NULL)
        AS street1,
    if(json_type(data, '$.CustomerAddress.Street2') = 'VARCHAR', data ->> '$.CustomerAddress.Street2', NULL)
        AS street2,
    if(json_type(data, '$.CustomerAddress.CityTownName') = 'VARCHAR', data ->> '$.CustomerAddress.CityTownName', NULL)
        AS city_town_name,
    if(json_type(data, '$.CustomerAddress.PostalCode') = 'VARCHAR', data ->> '$.CustomerAddress.PostalCode', NULL)
        AS postal_code,
    if(json_type(data, '$.CustomerAddress.Phone') = 'VARCHAR', data ->> '$.CustomerAddress.Phone', NULL)
        AS phone,
    TRY_CAST((data -> '$.CustomerAddress.Latitude')::VARCHAR AS DOUBLE) AS latitude,
    TRY_CAST((data -> '$.CustomerAddress.Longitude')::VARCHAR AS DOUBLE) AS longitude
FROM {{usable_fetches}}
WHERE (data -> '$.OrderMethod')::VARCHAR = '1'
