SELECT
    promotion_type, benefit_type, discount_type,
    count(DISTINCT promotion_id) AS promotions,
    count(DISTINCT s.promotion_id) AS used_promotions,
    count(order_id) AS orders,
    coalesce(sum(total), 0)::DOUBLE AS revenue,
    coalesce(sum(s.discount), 0)::DOUBLE AS discount,
    coalesce(sum(s.discount), 0)::DOUBLE / nullif(count(order_id), 0) AS discount_per_order
FROM promotions LEFT JOIN {{sales}} s USING (promotion_id)
WHERE promotion_id <> 0
GROUP BY ALL
