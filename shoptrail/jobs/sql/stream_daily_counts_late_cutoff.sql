SELECT event_day, area, adid, count(*) FILTER (WHERE arrived_at < event_day + INTERVAL 25 HOUR) AS on_time_count,
    count(*) - on_time_count AS late_count
FROM ad_clicks GROUP BY event_day, area, adid
