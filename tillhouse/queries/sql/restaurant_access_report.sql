WITH reaching AS (
    SELECT
        coalesce(h.restaurant_id, noted_restaurant_id) AS restaurant_id,
        count(*) AS accounts,
        last(account_id ORDER BY last_success_at, account_id) FILTER (last_outcome = 'ok') AS chosen
    FROM {{account_health}} h
    WHERE active AND coalesce(h.restaurant_id, noted_restaurant_id) IS NOT NULL
    GROUP BY 1
)
SELECT
    restaurant_id,
    r.restaurant_id IS NOT NULL AS is_stored,
    coalesce(accounts, 0) AS accounts,
    chosen AS account_id,
    CASE WHEN chosen IS NOT NULL THEN 'working' WHEN accounts > 0 THEN 'failing' ELSE 'no_account' END
        AS access
FROM restaurants r FULL JOIN reaching USING (restaurant_id)
