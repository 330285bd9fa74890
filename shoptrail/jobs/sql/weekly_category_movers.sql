WITH ranked AS (
    SELECT date_trunc('week', action_at)::DATE AS week_start, category_id, sum(clicked)::BIGINT AS click_count,
        sum(ordered)::BIGINT AS order_count, sum(paid)::BIGINT AS pay_count,
        row_number() OVER (
            PARTITION BY week_start ORDER BY click_count DESC, order_count DESC, pay_count DESC, category_id
        )::INT AS rank
    FROM category_credits WHERE action_at IS NOT NULL GROUP BY week_start, category_id
)
SELECT this.*, previous.rank AS previous_rank
FROM ranked this
LEFT JOIN ranked previous ON previous.category_id = this.category_id AND previous.week_start = this.week_start - 7
WHERE this.rank <= 10
