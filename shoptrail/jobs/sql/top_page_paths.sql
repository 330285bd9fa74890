WITH paths AS (
    SELECT session_id, page_id || '-' || lead(page_id, 1) OVER onward || '-' || lead(page_id, 2) OVER onward
        || '-' || lead(page_id, 3) OVER onward AS path
    FROM session_rows WHERE next_page IS DISTINCT FROM page_id
    WINDOW onward AS (PARTITION BY session_id ORDER BY place)
)
SELECT path, count(*) AS occurrence_count, count(DISTINCT session_id) AS session_count,
    row_number() OVER (ORDER BY count(*) DESC, path)::INT AS rank
FROM paths WHERE path IS NOT NULL GROUP BY path QUALIFY rank <= 100
