-- The rows of every session in order, each with its place and the next row's page.
SELECT *, row_number() OVER in_session AS place, lead(page_id) OVER in_session AS next_page
FROM user_visit_action WHERE session_id IS NOT NULL AND action_time IS NOT NULL
WINDOW in_session AS (PARTITION BY session_id ORDER BY action_time, page_id)
