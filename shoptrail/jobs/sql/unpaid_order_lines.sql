WITH ordered AS (
    SELECT DISTINCT user_id, action_at, unnest(order_products) AS product_id
    FROM typed_actions WHERE action_at IS NOT NULL
), paid AS (
    SELECT DISTINCT user_id, action_at, unnest(pay_products) AS product_id FROM typed_actions
)
SELECT ordered.user_id, ordered.action_at AS ordered_at, ordered.product_id, min(paid.action_at) AS paid_at
FROM ordered LEFT JOIN paid
    ON paid.user_id = ordered.user_id AND paid.product_id = ordered.product_id AND paid.action_at >= ordered.action_at
GROUP BY ALL HAVING paid_at IS NULL OR paid_at > ordered_at + INTERVAL 1800 SECOND
