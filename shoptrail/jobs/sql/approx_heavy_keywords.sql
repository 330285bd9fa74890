SELECT keyword, count(*) AS search_count, (sum(count(*)) OVER ())::BIGINT AS total_searches
FROM typed_actions WHERE keyword IS NOT NULL GROUP BY keyword QUALIFY search_count * 200 >= total_searches
