WITH clicks AS (
    SELECT click_product_id AS product_id, count(*) AS clicks FROM user_visit_action GROUP BY ALL
), orders AS (
    SELECT product_id, count(*) AS orders FROM (SELECT unnest(order_products) AS product_id FROM typed_actions)
    GROUP BY ALL
), payments AS (
    SELECT product_id, count(*) AS payments, count(DISTINCT user_id) AS buyers
    FROM (SELECT user_id, unnest(pay_products) AS product_id FROM typed_actions) GROUP BY ALL
)
SELECT product_id, product_name, coalesce(clicks, 0) AS click_count, coalesce(orders, 0) AS order_count,
    coalesce(payments, 0) AS pay_count, coalesce(buyers, 0) AS buyer_count,
    order_count / clicks AS order_rate, pay_count / orders AS pay_rate
FROM product_info
LEFT JOIN clicks USING (product_id) LEFT JOIN orders USING (product_id) LEFT JOIN payments USING (product_id)
