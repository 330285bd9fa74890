SELECT action_at::DATE AS action_day, area, product_id, product_name, count(*) AS click_count,
    row_number() OVER (PARTITION BY action_day, area ORDER BY count(*) DESC, product_id)::INT AS rank
FROM typed_actions JOIN city_info USING (city_id) JOIN product_info ON product_id = click_product_id
WHERE product_id > 0 AND action_at IS NOT NULL
GROUP BY action_day, area, product_id, product_name QUALIFY rank <= 3
