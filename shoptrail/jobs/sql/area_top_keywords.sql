SELECT area, keyword, count(*) AS search_count, count(DISTINCT user_id) AS user_count,
    row_number() OVER (PARTITION BY area ORDER BY count(*) DESC, keyword)::INT AS rank
FROM typed_actions JOIN city_info USING (city_id) WHERE keyword IS NOT NULL GROUP BY area, keyword QUALIFY rank <= 10
