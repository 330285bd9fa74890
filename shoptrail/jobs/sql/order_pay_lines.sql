SELECT user_id, session_id, action_time, stage, generate_subscripts(products, 1)::INT AS line_no,
    unnest(products) AS product_id
FROM (
    SELECT *, 'order' AS stage, order_products AS products FROM typed_actions
    UNION ALL SELECT *, 'pay', pay_products FROM typed_actions
)
