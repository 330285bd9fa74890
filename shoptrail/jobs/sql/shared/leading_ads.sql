-- The three ads with most admitted clicks of every day and area.
SELECT event_day, area, adid, count(*) AS click_count,
    row_number() OVER (PARTITION BY event_day, area ORDER BY click_count DESC, adid)::INT AS rank
FROM gated_clicks WHERE admitted GROUP BY event_day, area, adid QUALIFY rank <= 3
