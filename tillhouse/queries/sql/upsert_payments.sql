SELECT
    payment_id, order_id, restaurant_id, payment_method_id, payment_method_type, payment_method_name,
    sub_total::DOUBLE AS sub_total,
    extra_charge::DOUBLE AS extra_charge,
    discount::DOUBLE AS discount,
    tax::DOUBLE AS tax,
    tip::DOUBLE AS tip,
    amount::DOUBLE AS amount,
    status
FROM (SELECT * FROM order_payments UNION ALL BY NAME SELECT * FROM {{fetched_payments}})
WHERE payment_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY payment_id ORDER BY fetched_at DESC NULLS LAST, fetch_id DESC, place DESC
) = 1
