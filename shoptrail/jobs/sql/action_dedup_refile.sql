SELECT action_day, sum(copies)::BIGINT AS input_rows, count(*) AS stored_rows,
    count(*) FILTER (WHERE date IS DISTINCT FROM action_day) AS refiled_rows
FROM (
    SELECT *, if(action_at IS NULL, 'unknown', left(action_time, 10)) AS action_day, count(*) AS copies
    FROM typed_actions GROUP BY ALL
)
GROUP BY action_day
