WITH paced AS (
    SELECT *, count(action_at) OVER (
        PARTITION BY session_id ORDER BY action_at RANGE BETWEEN CURRENT ROW AND INTERVAL 59 SECOND FOLLOWING
    ) AS in_a_minute
    FROM typed_actions WHERE session_id IS NOT NULL
)
SELECT session_id, count(*) AS action_count, max(in_a_minute) AS peak_actions,
    count(DISTINCT date_trunc('hour', action_at)) AS active_hours,
    count(DISTINCT click_product_id) FILTER (WHERE click_product_id > 0) AS product_count,
    peak_actions > 20 AS too_fast, active_hours > 8 AS too_long, product_count > 100 AS too_broad,
    too_fast OR too_long OR too_broad AS is_robot
FROM paced GROUP BY session_id
