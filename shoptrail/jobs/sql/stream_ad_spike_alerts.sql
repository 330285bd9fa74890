WITH windows AS (SELECT adid, ms // 600000 AS slot, count(*) AS clicks FROM ad_clicks GROUP BY ALL)
SELECT this.adid, epoch_ms(this.slot * 600000) AS window_start, this.clicks AS click_count,
    coalesce(sum(earlier.clicks), 0)::BIGINT AS previous_hour_count
FROM windows this
LEFT JOIN windows earlier ON earlier.adid = this.adid AND earlier.slot BETWEEN this.slot - 6 AND this.slot - 1
WHERE this.clicks >= 20
GROUP BY this.adid, this.slot, this.clicks HAVING click_count > previous_hour_count / 2
