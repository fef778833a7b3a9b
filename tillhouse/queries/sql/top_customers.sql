SELECT
    s.restaurant_id,
    (row_number() OVER (PARTITION BY s.restaurant_id ORDER BY sum(total) DESC, customer_id))::INTEGER
        AS place,
    customer_id,
    full_name,
    count(*) AS orders,
    sum(total)::DOUBLE AS spend,
    spend / nullif(sum(sum(total)) OVER (PARTITION BY s.restaurant_id), 0)::DOUBLE AS revenue_share
FROM {{sales}} s LEFT JOIN restaurant_customers USING (customer_id)
GROUP BY s.restaurant_id, customer_id, full_name
QUALIFY place <= 10
