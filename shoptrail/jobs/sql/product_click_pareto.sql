WITH ranked AS (
    SELECT product_id, count(*) AS click_count, row_number() OVER by_clicks AS rank,
        sum(count(*)) OVER by_clicks AS running, sum(count(*)) OVER () AS total
    FROM user_visit_action JOIN product_info ON product_id = click_product_id
    WHERE product_id > 0 GROUP BY product_id
    WINDOW by_clicks AS (ORDER BY count(*) DESC, product_id)
)
SELECT product_id, click_count, rank, running / total AS cumulative_share,
    CASE WHEN (running - click_count) * 5 < total * 4 THEN 'A'
         WHEN (running - click_count) * 20 < total * 19 THEN 'B' ELSE 'C' END AS band
FROM ranked
