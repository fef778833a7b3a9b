SELECT
    o.order_id,
    o.restaurant_id,
    o.total::DOUBLE AS total,
    count(payment_id) AS payments,
    coalesce(sum(amount), 0)::DOUBLE AS paid,
    (coalesce(sum(amount), 0) - o.total)::DOUBLE AS difference,
    if(payments = 0, 'no_payment', if(difference < 0, 'underpaid', 'overpaid')) AS finding
FROM restaurant_orders o LEFT JOIN order_payments p ON p.order_id = o.order_id AND p.status = 1
WHERE payment_status = 1
GROUP BY o.order_id, o.restaurant_id, o.total
HAVING difference <> 0
