-- Conversion for every pair of pages with a jump.
SELECT page_id AS from_page, next_page AS to_page, count(*) AS jump_count,
    (SELECT count(*) FROM user_visit_action visit WHERE visit.page_id = step.page_id) AS visit_count
FROM session_rows step WHERE next_page IS NOT NULL GROUP BY page_id, next_page
