SELECT DISTINCT event_time, area, city, userid, adid FROM ad_clicks
