WITH baskets AS MATERIALIZED (
    SELECT row_number() OVER () AS basket, list_distinct(order_products) AS items
    FROM typed_actions WHERE len(order_products) > 0
), lines AS (
    SELECT *, count(*) OVER (PARTITION BY item) AS item_baskets FROM (SELECT basket, unnest(items) AS item FROM baskets)
)
SELECT a.item AS product_a, b.item AS product_b, count(*) AS pair_count,
    count(*) / a.item_baskets AS confidence_ab, count(*) / b.item_baskets AS confidence_ba,
    count(*) * (SELECT count(*) FROM baskets) / (a.item_baskets * b.item_baskets) AS lift
FROM lines a JOIN lines b ON a.basket = b.basket AND a.item < b.item
GROUP BY a.item, b.item, a.item_baskets, b.item_baskets HAVING count(*) >= 3
