-- Every action with its kind, its time if that is well formed, its normalised keyword and its id lists.
SELECT *,
    CASE WHEN click_category_id != -1 THEN 'click'
         WHEN order_category_ids IS NOT NULL THEN 'order'
         WHEN pay_category_ids IS NOT NULL THEN 'pay'
         WHEN search_keyword IS NOT NULL THEN 'search'
         ELSE 'view' END AS kind,
    CASE WHEN regexp_full_match(action_time, '\d{4}-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d')
              AND action_time >= '0001' THEN try_cast(action_time AS TIMESTAMP) END AS action_at,
    nullif(trim(regexp_replace(lower(search_keyword), ' +', ' ', 'g'), ' '), '') AS keyword,
    [try_cast(p AS BIGINT) FOR p IN split(order_category_ids, ',') IF regexp_full_match(p, ' *\d{1,18} *')]
        AS order_categories,
    [try_cast(p AS BIGINT) FOR p IN split(pay_category_ids, ',') IF regexp_full_match(p, ' *\d{1,18} *')]
        AS pay_categories,
    [try_cast(p AS BIGINT) FOR p IN split(order_product_ids, ',') IF regexp_full_match(p, ' *\d{1,18} *')]
        AS order_products,
    [try_cast(p AS BIGINT) FOR p IN split(pay_product_ids, ',') IF regexp_full_match(p, ' *\d{1,18} *')]
        AS pay_products,
    CASE kind WHEN 'click' THEN [click_category_id] WHEN 'order' THEN order_categories
              WHEN 'pay' THEN pay_categories ELSE [] END AS category_ids,
    date BETWEEN '2019-11-01' AND '2019-12-28'
        AND user_id IN (SELECT user_id FROM user_info WHERE age BETWEEN 20 AND 50) AS in_audience
FROM user_visit_action
