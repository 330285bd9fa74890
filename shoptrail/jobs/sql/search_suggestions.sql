WITH popular AS (
    SELECT keyword, count(DISTINCT user_id) AS user_count FROM typed_actions
    WHERE keyword IS NOT NULL GROUP BY keyword HAVING user_count >= 3
)
SELECT *, row_number() OVER (PARTITION BY typed ORDER BY user_count DESC, keyword)::INT AS rank
FROM (SELECT left(keyword, unnest(generate_series(1, length(keyword)))) AS typed, * FROM popular) QUALIFY rank <= 5
