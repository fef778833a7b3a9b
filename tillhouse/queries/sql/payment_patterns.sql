SELECT
    s.restaurant_id, month_start, payment_method_type,
    count(*) AS payments,
    count(*) FILTER (p.status = 1) AS paid,
    count(*) FILTER (p.status = 2) AS failed,
    count(*) FILTER (p.status = 3) AS refunded,
    coalesce(sum(amount) FILTER (p.status = 1), 0)::DOUBLE AS paid_amount,
    coalesce(sum(extra_charge) FILTER (p.status = 1), 0)::DOUBLE AS extra_charges,
    coalesce(sum(p.tip) FILTER (p.status = 1), 0)::DOUBLE AS tips,
    failed / count(*) AS failure_rate,
    count(*) / sum(count(*)) OVER (PARTITION BY s.restaurant_id, month_start) AS payment_share
FROM order_payments p JOIN {{sales}} s USING (order_id)
GROUP BY 1, 2, 3
