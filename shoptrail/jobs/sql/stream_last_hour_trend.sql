SELECT adid, sum(clicks)::BIGINT AS click_count,
    to_json(list(json_object(label, clicks) ORDER BY minute))::VARCHAR AS trend
FROM recent_minutes WHERE minutes_ago BETWEEN 0 AND 59 GROUP BY adid
