-- Every banned user with the time of the ban and their admitted and dropped clicks.
SELECT userid, epoch_ms((ban_tick + 1) * 3000) AS banned_at, count(*) FILTER (WHERE admitted) AS admitted_clicks,
    count(*) FILTER (WHERE NOT admitted) AS dropped_clicks
FROM gated_clicks WHERE ban_tick IS NOT NULL GROUP BY userid, ban_tick
