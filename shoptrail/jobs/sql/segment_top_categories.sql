WITH segments AS (
    SELECT user_id, 'gender' AS dimension, lower(trim(gender, ' ')) AS label FROM user_info
    UNION ALL SELECT user_id, 'professional', lower(trim(professional, ' ')) FROM user_info
    UNION ALL SELECT user_id, 'age', if(age >= 0, (age // 10 * 10)::VARCHAR, '') FROM user_info
)
SELECT dimension, if(label != '', label, 'unknown') AS segment, category_id, sum(clicked)::BIGINT AS click_count,
    sum(ordered)::BIGINT AS order_count, sum(paid)::BIGINT AS pay_count,
    row_number() OVER (
        PARTITION BY dimension, segment ORDER BY click_count DESC, order_count DESC, pay_count DESC, category_id
    )::INT AS rank
FROM category_credits JOIN segments USING (user_id)
GROUP BY dimension, segment, category_id QUALIFY rank <= 10
