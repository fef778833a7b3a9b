WITH latest AS (
    SELECT
        restaurant_id,
        if(json_type(data, '$.Restaurant.Name') = 'VARCHAR', data ->> '$.Restaurant.Name', NULL)
            AS name,
        TRY_CAST(regexp_extract(data -> '$.Restaurant.MenuID', '^-?\d+$') AS BIGINT) AS menu_id
    FROM {{usable_fetches}}
    QUALIFY row_number() OVER (PARTITION BY restaurant_id ORDER BY fetched_at DESC, fetch_id DESC) = 1
)
SELECT
    latest.*,
    CASE
        WHEN r.restaurant_id IS NULL THEN 'inserted'
        WHEN r.name IS NOT DISTINCT FROM latest.name THEN 'same_name'
        ELSE 'renamed'
    END AS action
FROM latest LEFT JOIN restaurants r USING (restaurant_id)
UNION ALL
SELECT *, 'same_name' FROM restaurants ANTI JOIN latest USING (restaurant_id)
