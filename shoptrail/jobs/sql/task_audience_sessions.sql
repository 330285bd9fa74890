SELECT task_id, session_id, count(*) AS action_count
FROM user_visit_action JOIN user_info USING (user_id)
JOIN valid_tasks ON (start_date IS NULL OR date >= start_date) AND (end_date IS NULL OR date <= end_date)
    AND (start_age IS NULL OR age >= start_age) AND (end_age IS NULL OR age <= end_age)
    AND (professionals IS NULL OR list_contains(professionals, professional))
    AND (genders IS NULL OR list_contains(genders, gender))
    AND (cities IS NULL OR list_contains(cities, city_id::VARCHAR))
WHERE session_id IS NOT NULL
GROUP BY task_id, session_id
HAVING bool_or(keywords IS NULL OR list_contains(keywords, search_keyword))
    AND bool_or(categories IS NULL OR list_contains(categories, click_category_id::VARCHAR))
