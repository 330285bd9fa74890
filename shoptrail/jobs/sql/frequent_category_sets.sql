WITH baskets AS MATERIALIZED (
    SELECT row_number() OVER () AS basket, list_distinct(order_categories) AS items,
        greatest(3, (count(*) OVER () + 999) // 1000) AS needed
    FROM typed_actions WHERE len(order_categories) > 0
), lines AS (
    SELECT basket, needed, unnest(items) AS item FROM baskets
), two AS (
    SELECT more.*, [fewer.item, more.item] AS itemset
    FROM lines fewer JOIN lines more ON more.basket = fewer.basket AND more.item > fewer.item
    QUALIFY count(*) OVER (PARTITION BY fewer.item, more.item) >= more.needed
), three AS (
    SELECT more.*, list_append(fewer.itemset, more.item) AS itemset
    FROM two fewer JOIN lines more ON more.basket = fewer.basket AND more.item > fewer.item
    QUALIFY count(*) OVER (PARTITION BY fewer.itemset, more.item) >= more.needed
), four AS (
    SELECT more.*, list_append(fewer.itemset, more.item) AS itemset
    FROM three fewer JOIN lines more ON more.basket = fewer.basket AND more.item > fewer.item
    QUALIFY count(*) OVER (PARTITION BY fewer.itemset, more.item) >= more.needed
)
SELECT array_to_string(itemset, ',') AS category_ids, len(itemset)::INT AS set_size, count(*) AS basket_count,
    count(*) / (SELECT count(*) FROM baskets) AS support
FROM (FROM two UNION ALL FROM three UNION ALL FROM four) GROUP BY itemset
