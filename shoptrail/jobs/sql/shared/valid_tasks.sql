-- The conditions of the valid tasks, null where absent.
SELECT * REPLACE (try_cast(start_age AS INT) AS start_age, try_cast(end_age AS INT) AS end_age)
FROM (
    SELECT task_id, nullif(params ->> 'startDate', '') AS start_date, nullif(params ->> 'endDate', '') AS end_date,
        nullif(params ->> 'startAge', '') AS start_age, nullif(params ->> 'endAge', '') AS end_age,
        split(nullif(params ->> 'professionals', ''), ',') AS professionals,
        split(nullif(params ->> 'gender', ''), ',') AS genders,
        split(nullif(params ->> 'city', ''), ',') AS cities,
        split(nullif(params ->> 'keywords', ''), ',') AS keywords,
        split(nullif(params ->> 'categoryIds', ''), ',') AS categories
    FROM task_objects WHERE list_has_all(['VARCHAR', 'NULL'], json_type(params, '$.*'))
)
WHERE coalesce(regexp_full_match(start_age, '\d{1,3}'), true) AND coalesce(regexp_full_match(end_age, '\d{1,3}'), true)
