SELECT DISTINCT 'blackList' AS store_key, userid AS field, '1' AS value FROM gated_clicks WHERE ban_tick IS NOT NULL
UNION ALL
SELECT 'date-user-ads', concat_ws(':', event_day, userid, adid), count(*)::VARCHAR
FROM gated_clicks WHERE admitted GROUP BY 2
UNION ALL
SELECT 'day-area-city-ads', concat_ws(':', event_day, area, city, adid), count(*)::VARCHAR
FROM gated_clicks WHERE admitted GROUP BY 2
UNION ALL
SELECT 'top3_ads_per_day:' || event_day, area, to_json(list(json_object(adid, click_count) ORDER BY rank))::VARCHAR
FROM leading_ads GROUP BY event_day, area
UNION ALL
SELECT 'last_hour_ads_click', adid, to_json(list(json_object(label, clicks) ORDER BY minute))::VARCHAR
FROM recent_minutes WHERE minutes_ago BETWEEN 0 AND 2 GROUP BY adid
