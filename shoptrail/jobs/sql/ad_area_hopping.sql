WITH hops AS (
    SELECT userid, area, lead(ms) OVER onward - ms AS pause, lead(area) OVER onward != area AND pause <= 600000 AS hop
    FROM ad_clicks WINDOW onward AS (PARTITION BY userid ORDER BY ms, record_id)
)
SELECT userid, count(*) FILTER (WHERE hop) AS hop_count, min(pause) FILTER (WHERE hop) AS shortest_hop_ms,
    count(*) AS click_count, count(DISTINCT area) AS area_count
FROM hops GROUP BY userid HAVING hop_count >= 3
