SELECT
    order_id,
    s.restaurant_id,
    s.status AS stored_status,
    f.status AS fetched_status,
    s.total::DOUBLE AS stored_total,
    f.total::DOUBLE AS fetched_total,
    s.review_rating AS stored_rating,
    f.review_rating AS fetched_rating
FROM restaurant_orders s JOIN {{latest_orders}} f USING (order_id)
WHERE (s.status, s.total, s.review_rating) IS DISTINCT FROM (f.status, f.total, f.review_rating)
