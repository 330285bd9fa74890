-- Admitted clicks per ad and minute in three-minute windows of event time.
SELECT date_trunc('minute', event_time) + to_minutes(ahead) AS window_end, adid,
    strftime(event_time, '%H:%M') AS event_minute, count(*) AS click_count
FROM (SELECT *, unnest([1, 2, 3]) AS ahead FROM gated_clicks WHERE admitted) GROUP BY ALL
