WITH timed AS MATERIALIZED (
    SELECT row_number() OVER () AS action_no, session_id, action_at, keyword, click_product_id
    FROM typed_actions WHERE session_id IS NOT NULL AND action_at IS NOT NULL
), searches AS (
    SELECT DISTINCT session_id, action_at, keyword FROM timed WHERE keyword IS NOT NULL
), credits AS (
    SELECT searches.*, click.action_no
    FROM timed click JOIN searches ON searches.session_id = click.session_id
        AND searches.action_at BETWEEN click.action_at - INTERVAL 1800 SECOND AND click.action_at
    WHERE click_product_id > 0
    QUALIFY row_number() OVER (PARTITION BY action_no ORDER BY searches.action_at DESC, searches.keyword) = 1
), per_search AS (
    SELECT session_id, action_at, keyword, count(action_no) AS clicks
    FROM searches LEFT JOIN credits USING (session_id, action_at, keyword) GROUP BY ALL
)
SELECT keyword, count(*) AS search_count, count(*) FILTER (WHERE clicks > 0) AS clicked_searches,
    sum(clicks)::BIGINT AS click_count, clicked_searches / search_count AS click_rate
FROM per_search GROUP BY keyword
