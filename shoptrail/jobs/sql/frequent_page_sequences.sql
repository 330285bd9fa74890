WITH steps AS MATERIALIZED (
    SELECT session_id, page_id, place,
        lag(place, 1, 0) OVER (PARTITION BY session_id, page_id ORDER BY place) AS last_seen
    FROM session_rows
), onward AS MATERIALIZED (
    -- From every place in a session, the next place of each page; place 0 is the session's start.
    SELECT session_id, unnest(range(last_seen, place)) AS place, page_id, place AS next_place,
        (SELECT greatest(3, (count(DISTINCT session_id) + 49) // 50) FROM steps) AS needed
    FROM steps
), one AS (
    SELECT session_id, [page_id] AS trail, next_place AS place FROM onward WHERE onward.place = 0
), two AS (
    SELECT session_id, list_append(one.trail, page_id) AS trail, next_place AS place
    FROM one JOIN onward USING (session_id, place) QUALIFY count(*) OVER (PARTITION BY one.trail, page_id) >= needed
), three AS (
    SELECT session_id, list_append(two.trail, page_id) AS trail, next_place AS place
    FROM two JOIN onward USING (session_id, place) QUALIFY count(*) OVER (PARTITION BY two.trail, page_id) >= needed
), four AS (
    SELECT session_id, list_append(three.trail, page_id) AS trail, next_place AS place
    FROM three JOIN onward USING (session_id, place) QUALIFY count(*) OVER (PARTITION BY three.trail, page_id) >= needed
)
SELECT array_to_string(trail, '-') AS pages, len(trail)::INT AS page_count, count(*) AS session_count
FROM (FROM two UNION ALL FROM three UNION ALL FROM four) GROUP BY trail
