SELECT record_id, userid, adid, count(DISTINCT action_at) AS order_count, min(action_at) AS first_order_at
FROM ad_clicks JOIN typed_actions
    ON user_id::VARCHAR = userid AND action_at BETWEEN event_time AND event_time + INTERVAL 30 MINUTE
WHERE order_category_ids IS NOT NULL GROUP BY record_id, userid, adid
