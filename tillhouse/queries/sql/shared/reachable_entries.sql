-- The entries on the pages before the first answered page that has none.
SELECT * FROM {{entries}} e
WHERE NOT EXISTS (
    SELECT 1 FROM {{distinct_pages}} p
    WHERE p.restaurant_id = e.restaurant_id
        AND p.body IS NOT NULL
        AND coalesce(len(p.elements), 0) = 0
        AND (p.page_index, p.page_id) < (e.page_index, e.page_id)
)
