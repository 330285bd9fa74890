WITH steps AS (
    SELECT *, lead(page_id) OVER (PARTITION BY session_id ORDER BY action_at, page_id) AS next_page
    FROM typed_actions WHERE session_id IS NOT NULL AND action_at IS NOT NULL
)
SELECT action_at::DATE AS action_day, page_id AS from_page, count(*) AS visit_count,
    count(*) FILTER (WHERE next_page = page_id + 1) AS jump_count, jump_count / visit_count AS ratio
FROM steps WHERE page_id BETWEEN 1 AND 6 GROUP BY action_day, page_id
