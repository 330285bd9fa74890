SELECT event_day, adid, count(*) AS raw_clicks, count(*) FILTER (WHERE admitted) AS admitted_clicks,
    count(*) FILTER (WHERE ban_tick IS NULL) AS clean_clicks
FROM gated_clicks GROUP BY event_day, adid
