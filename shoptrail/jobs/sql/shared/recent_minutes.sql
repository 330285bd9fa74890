-- Admitted clicks per ad and event minute, with the minutes from there to the latest arrival.
SELECT adid, ms // 60000 AS minute, strftime(min(event_time), '%H:%M') AS label, count(*) AS clicks,
    (SELECT max(epoch_us(arrival_time)) // 60000000 FROM ads_log) - min(ms) // 60000 AS minutes_ago
FROM gated_clicks WHERE admitted GROUP BY adid, minute
