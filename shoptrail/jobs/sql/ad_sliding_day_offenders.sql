WITH loads AS (
    SELECT *, count(*) OVER (PARTITION BY userid, adid ORDER BY ms RANGE 86399999 PRECEDING) AS click_load
    FROM numbered_clicks
)
SELECT userid, adid, max(click_load) AS peak_load, min(event_time) FILTER (WHERE click_load > 60) AS first_over_at,
    max(click_no) AS peak_day_count
FROM loads GROUP BY userid, adid HAVING peak_load > 60
