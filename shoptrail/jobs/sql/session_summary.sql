SELECT session_id, min(action_at) AS started_at, max(action_at) AS ended_at,
    date_diff('second', started_at, ended_at) AS duration_seconds, count(*) AS action_count,
    count(DISTINCT user_id) AS user_count, count(DISTINCT page_id) AS page_count,
    count(*) FILTER (WHERE kind = 'search') AS search_count, count(*) FILTER (WHERE kind = 'click') AS click_count,
    count(*) FILTER (WHERE kind = 'order') AS order_count, count(*) FILTER (WHERE kind = 'pay') AS pay_count
FROM typed_actions WHERE session_id IS NOT NULL GROUP BY session_id
