WITH activity AS (
    SELECT user_id, count(*) AS actions, count(DISTINCT session_id) AS sessions, count(pay_category_ids) AS payments,
        max(action_at) AS last_seen_at
    FROM typed_actions GROUP BY user_id
), favourites AS (
    SELECT user_id, click_category_id AS favourite_category
    FROM user_visit_action WHERE click_category_id != -1 GROUP BY user_id, click_category_id
    QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY count(*) DESC, click_category_id) = 1
), homes AS (
    SELECT user_id, area AS usual_area FROM user_visit_action JOIN city_info USING (city_id) GROUP BY user_id, area
    QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY count(*) DESC, area) = 1
)
SELECT user_id, coalesce(actions, 0) AS action_count, coalesce(sessions, 0) AS session_count,
    coalesce(payments, 0) AS pay_count, last_seen_at, favourite_category, usual_area
FROM user_info
LEFT JOIN activity USING (user_id) LEFT JOIN favourites USING (user_id) LEFT JOIN homes USING (user_id)
