-- Every click with its number, by arrival, among its user's clicks on that ad that day.
SELECT *, row_number() OVER (PARTITION BY userid, event_day, adid ORDER BY tick) AS click_no FROM ad_clicks
