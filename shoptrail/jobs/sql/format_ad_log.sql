SELECT record_id, concat_ws(' ', ms, area, city, userid, adid) AS value FROM ad_clicks
