WITH moves AS (
    SELECT click_product_id AS product_id,
        lead(click_product_id) OVER (PARTITION BY session_id ORDER BY action_time, click_product_id) AS next_product_id
    FROM user_visit_action WHERE click_product_id > 0 AND session_id IS NOT NULL AND action_time IS NOT NULL
)
SELECT product_id, next_product_id, count(*) AS move_count,
    count(*) / sum(count(*)) OVER (PARTITION BY product_id) AS share,
    row_number() OVER (PARTITION BY product_id ORDER BY count(*) DESC, next_product_id)::INT AS rank
FROM moves WHERE next_product_id != product_id GROUP BY product_id, next_product_id QUALIFY rank <= 5
