WITH firsts AS (
    SELECT *, fetch_id IS NOT NULL AS is_new
    FROM (SELECT * FROM promotions UNION ALL BY NAME SELECT * FROM {{fetched_promotions}})
    WHERE promotion_id <> 0
    QUALIFY row_number() OVER (PARTITION BY promotion_id ORDER BY fetched_at NULLS FIRST, fetch_id) = 1
)
SELECT
    promotion_id,
    row_number() OVER (ORDER BY is_new, promotion_id) AS promotion_key,
    restaurant_id,
    company_id,
    name AS promotion_name,
    description AS promotion_description,
    promotion_type, benefit_type, discount_type,
    discount_amount::DOUBLE AS discount_amount,
    min_sub_total::DOUBLE AS min_subtotal,
    coupon_code,
    only_first_order AS is_first_order_only,
    once_per_customer AS is_once_per_customer,
    is_new
FROM firsts
