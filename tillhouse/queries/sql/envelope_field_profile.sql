WITH usable AS {{usable_fetches}},
objects AS (
    SELECT *, count(*) OVER (PARTITION BY object_name) AS total
    FROM (
        SELECT 'Data' AS object_name, data AS members FROM usable
        UNION ALL SELECT 'Restaurant', data -> '$.Restaurant' FROM usable
        UNION ALL SELECT 'Customer', data -> '$.Customer' FROM usable
        UNION ALL SELECT 'Promotion', data -> '$.Promotion' FROM usable
        UNION ALL SELECT 'CustomerAddress', data -> '$.CustomerAddress' FROM usable
        UNION ALL SELECT 'Payments', unnest(json_extract(data, '$.Payments[*]')) FROM usable
    )
    WHERE json_type(members) = 'OBJECT'
)
SELECT
    object_name,
    field,
    count(*) AS present,
    count(*) FILTER (json_type(members, '/' || field) = 'NULL') AS null_values,
    any_value(total) - count(*) AS absent
FROM (SELECT *, unnest(json_keys(members)) AS field FROM objects)
GROUP BY object_name, field
