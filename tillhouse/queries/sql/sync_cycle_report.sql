WITH reached AS MATERIALIZED (SELECT * FROM {{checked_entries}}),
details AS (
    SELECT
        requested_order_id AS order_id,
        bool_or(
            status IS NOT NULL AND delivery_type IS NOT NULL AND order_method IS NOT NULL
            AND sub_total IS NOT NULL AND total IS NOT NULL
            AND coalesce(length(review_message), 0) <= 1000
        ) AS is_sound
    FROM {{fetched_orders}}
    JOIN (SELECT DISTINCT fetch_id, order_id AS requested_order_id FROM order_envelopes)
        USING (fetch_id)
    GROUP BY ALL
),
pages AS (
    SELECT
        *,
        coalesce(len(elements), 0) > 0 AS has_entries,
        page_id IN (SELECT page_id FROM reached WHERE stops)
            OR (body IS NOT NULL AND NOT has_entries) AS is_last
    FROM {{distinct_pages}}
),
events AS (
    SELECT restaurant_id, has_entries AS pages_read, body IS NULL AS failed_pages
    FROM pages
    QUALIFY count(*) FILTER (is_last) OVER (PARTITION BY restaurant_id ORDER BY page_index, page_id)
        = is_last::INTEGER
    UNION ALL BY NAME
    SELECT
        restaurant_id,
        is_known AS skipped,
        NOT is_known AND is_sound IS NULL AS failed,
        NOT is_known AND is_sound IS NOT NULL AS loaded,
        NOT is_known AND is_sound AS star_loaded
    FROM reached LEFT JOIN details USING (order_id)
    WHERE year(creation_date) >= 2020
)
SELECT
    restaurant_id,
    count(*) FILTER (pages_read) AS pages_read,
    count(*) FILTER (failed_pages) AS failed_pages,
    count(*) FILTER (skipped) AS skipped,
    count(*) FILTER (failed) AS failed,
    count(*) FILTER (loaded) AS loaded,
    count(*) FILTER (star_loaded) AS star_loaded
FROM events
GROUP BY ROLLUP (restaurant_id)
