WITH active AS (
    SELECT *, min(day) OVER (PARTITION BY user_id) AS first_day
    FROM (SELECT DISTINCT user_id, action_at::DATE AS day FROM typed_actions WHERE action_at IS NOT NULL)
)
SELECT action_day, count(DISTINCT user_id) FILTER (WHERE day = action_day) AS daily_users,
    count(DISTINCT user_id) FILTER (WHERE day > action_day - 7) AS weekly_users,
    count(DISTINCT user_id) AS monthly_users,
    count(DISTINCT user_id) FILTER (WHERE first_day = action_day) AS new_users
FROM (SELECT DISTINCT day AS action_day FROM active) JOIN active ON day BETWEEN action_day - 29 AND action_day
GROUP BY action_day
