SELECT task_id, category_id, sum(clicked)::BIGINT AS click_count, sum(ordered)::BIGINT AS order_count,
    sum(paid)::BIGINT AS pay_count,
    row_number() OVER (
        PARTITION BY task_id ORDER BY click_count DESC, order_count DESC, pay_count DESC, category_id
    )::INT AS rank
FROM category_credits JOIN user_info USING (user_id)
JOIN valid_tasks ON (start_date IS NULL OR date >= start_date) AND (end_date IS NULL OR date <= end_date)
    AND (start_age IS NULL OR age >= start_age) AND (end_age IS NULL OR age <= end_age)
GROUP BY task_id, category_id QUALIFY rank <= 10
