SELECT
    'order_restaurant' AS check_name,
    count(*) AS checked,
    count(*) - count(p.restaurant_id) AS violations
FROM restaurant_orders c LEFT JOIN restaurants p USING (restaurant_id)
UNION ALL
SELECT 'order_customer', count(*), count(*) - count(p.customer_id)
FROM restaurant_orders c LEFT JOIN restaurant_customers p USING (customer_id)
UNION ALL
SELECT 'order_address', count(c.address_id), count(c.address_id) - count(p.address_id)
FROM restaurant_orders c LEFT JOIN customer_addresses p USING (address_id)
UNION ALL
SELECT 'order_promotion', count(c.promotion_id), count(c.promotion_id) - count(p.promotion_id)
FROM restaurant_orders c LEFT JOIN promotions p USING (promotion_id)
UNION ALL
SELECT 'payment_order', count(c.order_id), count(c.order_id) - count(p.order_id)
FROM order_payments c LEFT JOIN restaurant_orders p USING (order_id)
UNION ALL
SELECT 'address_customer', count(c.customer_id), count(c.customer_id) - count(p.customer_id)
FROM customer_addresses c LEFT JOIN restaurant_customers p USING (customer_id)
UNION ALL
SELECT 'customer_restaurant', count(*), count(*) - count(p.restaurant_id)
FROM restaurant_customers c LEFT JOIN restaurants p USING (restaurant_id)
UNION ALL
SELECT 'mark_order', count(*), count(*) - count(p.order_id)
FROM processed_orders c LEFT JOIN restaurant_orders p USING (order_id)
UNION ALL
SELECT 'mark_unique', count(*), count(*) FILTER (n > 1)
FROM (SELECT count(*) AS n FROM processed_orders GROUP BY order_id, fact_type)
UNION ALL
SELECT 'current_version_unique', count(*), count(*) FILTER (n > 1)
FROM (SELECT count(*) AS n FROM customer_versions WHERE is_current GROUP BY customer_id)
