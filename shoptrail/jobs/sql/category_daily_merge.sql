SELECT action_at::DATE AS action_day, category_id, sum(clicked)::BIGINT AS click_count,
    sum(ordered)::BIGINT AS order_count, sum(paid)::BIGINT AS pay_count
FROM category_credits WHERE action_at IS NOT NULL GROUP BY ALL
