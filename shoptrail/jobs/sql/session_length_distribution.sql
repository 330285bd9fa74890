WITH sessions AS (
    SELECT date_diff('second', min(action_at), max(action_at)) AS seconds, count(*) AS steps
    FROM typed_actions WHERE in_audience AND session_id IS NOT NULL AND action_at IS NOT NULL GROUP BY session_id
), buckets AS (
    SELECT *, lead(bucket_start) OVER (PARTITION BY measure ORDER BY bucket_start) AS bucket_end
    FROM (
        SELECT 'seconds' AS measure, unnest([0, 10, 60, 300, 1800]) AS bucket_start
        UNION ALL SELECT 'steps', unnest([1, 2, 4, 10, 30])
    )
)
SELECT measure, bucket_start, count(steps) AS session_count,
    count(steps) / nullif((SELECT count(*) FROM sessions), 0) AS share
FROM buckets LEFT JOIN sessions ON if(measure = 'steps', steps, seconds) >= bucket_start
    AND coalesce(if(measure = 'steps', steps, seconds) < bucket_end, true)
GROUP BY measure, bucket_start
