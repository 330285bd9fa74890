SELECT session_id, date_trunc('hour', min(action_at)) AS start_hour,
    count(*) OVER (PARTITION BY start_hour) AS hour_sessions, count(*) AS action_count
FROM typed_actions WHERE session_id IS NOT NULL AND action_at IS NOT NULL GROUP BY session_id
QUALIFY row_number() OVER (PARTITION BY start_hour ORDER BY sha256(session_id)) <= ceil(hour_sessions / 10)
