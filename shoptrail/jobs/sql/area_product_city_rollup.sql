WITH named AS (SELECT * FROM named_clicks WHERE product_name IS NOT NULL)
SELECT 'city' AS level, product_name, area, city_name, count(*) AS click_count,
    count(*) / sum(count(*)) OVER (PARTITION BY product_name, area) AS parent_share
FROM named GROUP BY product_name, area, city_name
UNION ALL
SELECT 'area', product_name, area, '', count(*), count(*) / sum(count(*)) OVER (PARTITION BY product_name)
FROM named GROUP BY product_name, area
UNION ALL
SELECT 'shop', product_name, '', '', count(*), 1 FROM named GROUP BY product_name
