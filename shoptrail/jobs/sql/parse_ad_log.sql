SELECT record_id, event_time, area, city, userid, adid, reject_reason
FROM ad_records LEFT JOIN ad_clicks USING (record_id)
