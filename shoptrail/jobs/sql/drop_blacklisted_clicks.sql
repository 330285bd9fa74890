SELECT record_id, event_time, area, city, userid, adid FROM ad_clicks ANTI JOIN listed_users USING (userid)
