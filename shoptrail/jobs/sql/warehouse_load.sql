WITH cells AS (
    SELECT 'user_visit_action' AS table_name, *
    FROM (SELECT [count(*), count(COLUMNS(*)), count(DISTINCT COLUMNS(*))] AS '\0' FROM user_visit_action)
        UNPIVOT (counts FOR column_name IN (COLUMNS(*)))
    UNION ALL SELECT 'user_info', *
    FROM (SELECT [count(*), count(COLUMNS(*)), count(DISTINCT COLUMNS(*))] AS '\0' FROM user_info)
        UNPIVOT (counts FOR column_name IN (COLUMNS(*)))
    UNION ALL SELECT 'product_info', *
    FROM (SELECT [count(*), count(COLUMNS(*)), count(DISTINCT COLUMNS(*))] AS '\0' FROM product_info)
        UNPIVOT (counts FOR column_name IN (COLUMNS(*)))
    UNION ALL SELECT 'city_info', *
    FROM (SELECT [count(*), count(COLUMNS(*)), count(DISTINCT COLUMNS(*))] AS '\0' FROM city_info)
        UNPIVOT (counts FOR column_name IN (COLUMNS(*)))
)
SELECT table_name, column_name, counts[1] AS row_count, counts[1] - counts[2] AS null_count,
    counts[3] AS distinct_count
FROM cells
