SELECT
    payment_id,
    fetch_id,
    envelope_order_id AS order_id,
    restaurant_id,
    date_trunc('hour', creation_date) AS hour_start,
    payment_method_id,
    amount::DOUBLE AS total_amount,
    status AS payment_status
FROM {{fetched_payments}}
WHERE payment_id IS NOT NULL AND payment_method_id IS NOT NULL
    AND sub_total IS NOT NULL AND amount IS NOT NULL AND status IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY payment_id ORDER BY fetch_id, place DESC) = 1
