SELECT record_id, event_time, area, city, userid, adid FROM gated_clicks WHERE admitted
