WITH kept AS (
    SELECT *, lead(page_id) OVER (
        PARTITION BY session_id, action_time IS NULL ORDER BY action_time, page_id, city_id
    ) AS next_page
    FROM typed_actions WHERE in_audience
)
SELECT area, page_id AS from_page, page_id + 1 AS to_page,
    count(*) FILTER (WHERE next_page = page_id + 1 AND session_id IS NOT NULL AND action_time IS NOT NULL)
        AS jump_count,
    count(*) AS visit_count, jump_count / visit_count AS ratio
FROM kept JOIN city_info USING (city_id) WHERE page_id BETWEEN 1 AND 6 GROUP BY area, page_id
