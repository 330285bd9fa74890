-- The tasks whose params are a JSON object.
SELECT * FROM (SELECT task_id, try_cast(params AS JSON) AS params FROM task_conditions)
WHERE json_type(params) = 'OBJECT'
