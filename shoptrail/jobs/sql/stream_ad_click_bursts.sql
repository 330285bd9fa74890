WITH pauses AS (
    SELECT *, ms - lag(ms) OVER (PARTITION BY userid ORDER BY ms) AS pause FROM ad_clicks
), numbered AS (
    SELECT *, count(*) FILTER (WHERE pause > 300000) OVER (PARTITION BY userid ORDER BY ms) AS burst FROM pauses
)
SELECT userid, min(event_time) AS first_click_at, max(event_time) AS last_click_at, count(*) AS click_count,
    count(DISTINCT adid) AS ad_count
FROM numbered GROUP BY userid, burst
