WITH checked AS (
    SELECT *, CASE WHEN regexp_full_match(date, '\d{4}-\d\d-\d\d') AND date >= '0001'
        THEN try_cast(date AS DATE) END AS filed_on
    FROM typed_actions
), counts AS (
    SELECT count(*) AS total_rows,
        count(*) FILTER (WHERE filed_on IS NULL) AS bad_date,
        count(*) FILTER (WHERE action_at IS NULL) AS bad_time,
        count(*) FILTER (WHERE filed_on > action_at::DATE) AS late,
        count(*) FILTER (WHERE session_id IS NULL) AS no_session,
        count(*) FILTER (WHERE user_id NOT IN (SELECT user_id FROM user_info)) AS unknown_user,
        count(*) FILTER (WHERE city_id NOT IN (SELECT city_id FROM city_info)) AS unknown_city,
        count(*) FILTER (WHERE click_product_id != -1
            AND click_product_id NOT IN (SELECT product_id FROM product_info)) AS unknown_product,
        count(*) FILTER (WHERE NOT regexp_full_match(
            concat_ws(',', '0', order_category_ids, order_product_ids, pay_category_ids, pay_product_ids),
            '0(, *\d{1,18} *)*')) AS bad_list,
        count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM user_visit_action)) AS repeat
    FROM checked
)
SELECT check_name, failed_rows, total_rows
FROM counts UNPIVOT (failed_rows FOR check_name IN (COLUMNS(* EXCLUDE total_rows)))
