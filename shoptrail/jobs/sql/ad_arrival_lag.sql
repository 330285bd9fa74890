SELECT date_trunc('hour', arrived_at) AS arrival_hour, shard, count(*) AS click_count,
    count(*) FILTER (WHERE lag < 0) AS early_count, count(*) FILTER (WHERE lag > 180000) AS late_count,
    list(lag ORDER BY lag)[(count(*) + 1) // 2] AS median_lag_ms,
    list(lag ORDER BY lag)[(99 * count(*) + 99) // 100] AS p99_lag_ms, max(lag) AS max_lag_ms
FROM (SELECT *, floor(epoch_us(arrived_at) / 1000)::BIGINT - ms AS lag FROM ad_clicks) GROUP BY arrival_hour, shard
