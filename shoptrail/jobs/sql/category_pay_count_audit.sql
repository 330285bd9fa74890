SELECT category_id, count(*) FILTER (WHERE kind = 'click') AS click_count,
    count(*) FILTER (WHERE kind = 'order') AS order_count, count(*) FILTER (WHERE kind = 'pay') AS pay_count,
    count(*) FILTER (WHERE kind = 'digit') AS legacy_pay_count
FROM (
    SELECT kind, category_id FROM category_credits
    UNION ALL
    SELECT 'digit', unnest(regexp_extract_all(pay_category_ids, '\d'))::BIGINT FROM typed_actions WHERE kind = 'pay'
)
GROUP BY category_id
