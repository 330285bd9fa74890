-- Every click with its user's ban, which the 61st click brings, and whether it is admitted.
SELECT *, min(tick) FILTER (WHERE click_no > 60) OVER (PARTITION BY userid) AS ban_tick,
    coalesce(tick <= ban_tick, true) AS admitted
FROM numbered_clicks
