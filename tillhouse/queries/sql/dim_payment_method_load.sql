SELECT
    p.restaurant_id,
    payment_method_id,
    dense_rank() OVER (ORDER BY p.restaurant_id, payment_method_id) AS payment_method_key,
    payment_method_name,
    payment_method_type,
    coalesce(payment_method_type IN (1, 2), false) AS is_digital,
    coalesce(payment_method_type = 3, false) AS is_card,
    coalesce(payment_method_type = 2, false) AS is_cash,
    coalesce(extra_charge > 0, false) AS requires_extra_charge
FROM order_payments p LEFT JOIN restaurant_orders USING (order_id)
WHERE payment_method_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY p.restaurant_id, payment_method_id ORDER BY creation_date NULLS LAST, payment_id
) = 1
