WITH thresholds AS (
    SELECT unnest([5, 10, 20, 40, 60, 100]) AS threshold
), bans AS (
    SELECT threshold, userid, min(tick) AS ban_tick
    FROM numbered_clicks JOIN thresholds ON click_no = threshold + 1 GROUP BY ALL
), losses AS (
    SELECT threshold, userid, count(*) FILTER (WHERE tick > ban_tick) AS dropped
    FROM bans JOIN ad_clicks USING (userid) GROUP BY ALL
)
SELECT threshold, count(userid) AS banned_users, coalesce(sum(dropped), 0)::BIGINT AS dropped_clicks,
    count(*) FILTER (WHERE is_fraud) AS confirmed_users, count(*) FILTER (WHERE NOT is_fraud) AS cleared_users
FROM thresholds LEFT JOIN losses USING (threshold) LEFT JOIN fraud_reviews USING (userid) GROUP BY threshold
