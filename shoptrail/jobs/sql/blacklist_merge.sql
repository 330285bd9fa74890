WITH peaks AS (SELECT userid, max(click_no) AS peak FROM numbered_clicks GROUP BY userid)
SELECT userid, CASE WHEN listed IS NULL THEN 'clicks' WHEN peak > 60 THEN 'both' ELSE 'edit' END AS origin,
    coalesce(peak, 0) AS peak_count
FROM (SELECT userid, true AS listed FROM listed_users) FULL JOIN peaks USING (userid)
WHERE listed OR peak > 60
