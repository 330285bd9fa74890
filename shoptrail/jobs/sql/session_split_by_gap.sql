WITH pauses AS (
    SELECT user_id, session_id, action_at,
        date_diff('second', lag(action_at) OVER (PARTITION BY user_id ORDER BY action_at), action_at) AS pause
    FROM typed_actions WHERE action_at IS NOT NULL
), numbered AS (
    SELECT *,
        count(*) FILTER (WHERE pause IS NULL OR pause > 1800) OVER (PARTITION BY user_id ORDER BY action_at) AS visit_no
    FROM pauses
)
SELECT user_id, visit_no, min(action_at) AS started_at, max(action_at) AS ended_at, count(*) AS action_count,
    count(DISTINCT session_id) AS session_count
FROM numbered GROUP BY user_id, visit_no
