WITH weeks AS (
    SELECT user_id, pay_category_ids, date_trunc('week', action_at)::DATE AS week,
        min(week) OVER (PARTITION BY user_id) AS cohort_week
    FROM typed_actions WHERE action_at IS NOT NULL
), cohorts AS (
    SELECT cohort_week, count(DISTINCT user_id) AS cohort_size FROM weeks GROUP BY cohort_week
)
SELECT cohort_week, ((week - cohort_week) // 7)::INT AS week_offset, cohort_size,
    count(DISTINCT user_id) AS active_users,
    count(DISTINCT user_id) FILTER (WHERE pay_category_ids IS NOT NULL) AS paying_users,
    active_users / cohort_size AS retention
FROM weeks JOIN cohorts USING (cohort_week) GROUP BY cohort_week, week, cohort_size
