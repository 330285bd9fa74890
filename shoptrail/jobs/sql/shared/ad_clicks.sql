-- The well-formed ad records, typed.
SELECT record_id, shard, make_timestamp(epoch_us(arrival_time)) AS arrived_at,
    floor(epoch_us(arrival_time) / 3000000)::BIGINT AS tick,
    try_cast(left(pieces[1], 13) AS BIGINT) AS ms, try(epoch_ms(ms)) AS event_time, event_time::DATE AS event_day,
    pieces[2] AS area, pieces[3] AS city, pieces[4] AS userid, pieces[5] AS adid
FROM ad_records WHERE reject_reason IS NULL
