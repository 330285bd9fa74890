-- The actions with a known city and a product from the catalog.
SELECT * FROM user_visit_action JOIN city_info USING (city_id) JOIN product_info ON product_id = click_product_id
