SELECT area,
    row_number() OVER (PARTITION BY area ORDER BY sum(clicks) DESC, product_name NULLS LAST)::INT AS rank,
    product_name, sum(clicks)::BIGINT AS product_count,
    first(city_name ORDER BY clicks DESC, city_name) AS city_name, max(clicks) AS city_count
FROM (SELECT area, product_name, city_name, count(*) AS clicks FROM named_clicks GROUP BY ALL)
GROUP BY area, product_name QUALIFY rank <= 3
