WITH payments AS (
    SELECT DISTINCT user_id, epoch_ms(action_at) AS paid_ms
    FROM typed_actions WHERE pay_category_ids IS NOT NULL AND action_at IS NOT NULL
), credits AS (
    SELECT adid, user_id, paid_ms - ms AS delay
    FROM payments JOIN ad_clicks ON userid = user_id::VARCHAR AND ms BETWEEN paid_ms - 86400000 AND paid_ms
    QUALIFY row_number() OVER (PARTITION BY user_id, paid_ms ORDER BY ms DESC, record_id DESC) = 1
)
SELECT adid, click_count, count(user_id) AS payment_count, count(DISTINCT user_id) AS buyer_count,
    avg(delay) / 1000 AS mean_delay_seconds
FROM (SELECT adid, count(*) AS click_count FROM ad_clicks GROUP BY adid) LEFT JOIN credits USING (adid)
GROUP BY adid, click_count
