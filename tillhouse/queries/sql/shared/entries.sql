-- Each element of each distinct page.
SELECT
    page_id, restaurant_id, page_index, fetched_at, position,
    TRY_CAST(regexp_extract(data -> '$.ID', '^-?\d+$') AS BIGINT) AS order_id,
    TRY_CAST(regexp_extract(data ->> '$.CreationDate', '^/Date\((-?\d+)\)/$', 1) AS BIGINT)
        AS creation_date_ms,
    epoch_ms(if(creation_date_ms BETWEEN -62135596800000 AND 253402300799999, creation_date_ms, NULL))
        AS creation_date
FROM (
    SELECT *, unnest(elements) AS data, generate_subscripts(elements, 1)::INTEGER AS position
    FROM {{distinct_pages}}
)
