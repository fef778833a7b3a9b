SELECT
    payment_id,
    payment_id AS payment_key,
    order_id,
    o.restaurant_id,
    date_trunc('hour', creation_date) AS hour_start,
    payment_method_id,
    p.sub_total::DOUBLE AS sub_total,
    extra_charge::DOUBLE AS extra_charge,
    p.discount::DOUBLE AS discount,
    tax::DOUBLE AS tax,
    p.tip::DOUBLE AS tip,
    amount::DOUBLE AS total_amount,
    p.status AS payment_status
FROM order_payments p JOIN {{screened_orders}} o USING (order_id)
WHERE reason IS NULL
    AND payment_method_id IS NOT NULL AND p.sub_total IS NOT NULL
    AND amount IS NOT NULL AND p.status IS NOT NULL
