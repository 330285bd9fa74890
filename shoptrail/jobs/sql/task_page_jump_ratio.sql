WITH flows AS (
    SELECT task_id,
        [if(regexp_full_match(p, ' *\d{1,18} *'), try_cast(p AS BIGINT), NULL)
            FOR p IN split(params ->> 'targetPageFlow', ',')] AS pages
    FROM task_objects WHERE json_type(params, '$.targetPageFlow') = 'VARCHAR'
), wanted AS (
    SELECT DISTINCT task_id, unnest(pages) AS from_page, unnest(pages[2:]) AS to_page FROM flows
)
SELECT task_id, from_page, to_page, jump_count, visit_count, jump_count / visit_count AS ratio
FROM wanted JOIN page_pairs USING (from_page, to_page)
