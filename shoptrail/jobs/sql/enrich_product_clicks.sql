SELECT date, session_id, click_product_id, product_name, city_id, city_name, area FROM named_clicks
