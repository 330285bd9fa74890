-- Admitted clicks per event day, area, city and ad.
SELECT event_day, area, city, adid, count(*) AS click_count FROM gated_clicks WHERE admitted GROUP BY ALL
