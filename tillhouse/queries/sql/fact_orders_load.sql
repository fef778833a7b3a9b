SELECT
    order_id,
    order_id AS order_key,
    date_trunc('hour', creation_date) AS hour_start,
    customer_id,
    o.restaurant_id,
    p.promotion_id,
    p.promotion_id IS NOT NULL AS is_promotion_applied,
    status AS order_status,
    delivery_type,
    order_method,
    sub_total::DOUBLE AS sub_total,
    delivery_fee::DOUBLE AS delivery_fee,
    service_charge::DOUBLE AS service_charge,
    discount::DOUBLE AS total_discount,
    total::DOUBLE AS total,
    used_points, review_rating, review_message
FROM {{screened_orders}} o LEFT JOIN promotions p ON p.promotion_id = nullif(o.promotion_id, 0)
WHERE reason IS NULL
