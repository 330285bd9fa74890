WITH cities AS (
    SELECT area, product_id, product_name, city_name, count(*) AS clicks,
        floor(clicks * 1000 / sum(clicks) OVER (PARTITION BY area, product_id) + 0.5) / 10 AS percent,
        row_number() OVER (PARTITION BY area, product_id ORDER BY clicks DESC, city_name) AS place
    FROM named_clicks WHERE product_id > 0 GROUP BY area, product_id, product_name, city_name
)
SELECT area, product_id, product_name, sum(clicks)::BIGINT AS product_count,
    string_agg(printf('%s: %.1f%%', city_name, percent), ',' ORDER BY place) FILTER (WHERE place <= 2)
        || printf(',其他：: %.1f%%', floor(100 - max(percent) - max(if(place = 2, percent, 0)) + 0.5))
        AS city_click_ratio
FROM cities GROUP BY area, product_id, product_name
QUALIFY rank() OVER (PARTITION BY area ORDER BY product_count DESC) <= 3
