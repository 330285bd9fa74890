WITH stays AS (
    SELECT page_id, date_diff('second', action_at,
        lead(action_at) OVER (PARTITION BY session_id ORDER BY action_at, page_id)) AS dwell
    FROM typed_actions WHERE session_id IS NOT NULL AND action_at IS NOT NULL
)
SELECT page_id, count(*) AS dwell_count,
    list(dwell ORDER BY dwell)[(50 * count(*) + 99) // 100] AS p50_seconds,
    list(dwell ORDER BY dwell)[(90 * count(*) + 99) // 100] AS p90_seconds,
    list(dwell ORDER BY dwell)[(99 * count(*) + 99) // 100] AS p99_seconds
FROM stays WHERE dwell IS NOT NULL GROUP BY page_id
