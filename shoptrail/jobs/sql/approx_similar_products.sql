WITH audiences AS (
    SELECT click_product_id AS product_id, user_id, count(*) OVER (PARTITION BY click_product_id) AS users
    FROM user_visit_action WHERE click_product_id > 0 GROUP BY click_product_id, user_id QUALIFY users >= 5
)
SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS shared_users,
    count(*) / (a.users + b.users - count(*)) AS similarity
FROM audiences a JOIN audiences b ON a.user_id = b.user_id AND a.product_id < b.product_id
GROUP BY a.product_id, b.product_id, a.users, b.users HAVING similarity >= 0.5
