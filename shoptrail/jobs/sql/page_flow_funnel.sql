WITH trails AS (
    SELECT string_agg('<' || page_id || '>', '' ORDER BY place) AS trail FROM session_rows GROUP BY session_id
), steps AS (
    SELECT step::INT AS step, ['<' || page || '>' FOR page IN range(1, step + 1)] AS pages FROM range(1, 8) t(step)
), counted AS (
    SELECT step,
        (SELECT count(*) FROM trails WHERE regexp_matches(trail, array_to_string(pages, '.*'))) AS reached_sessions,
        (SELECT count(*) FROM trails WHERE contains(trail, array_to_string(pages, ''))) AS direct_sessions
    FROM steps
)
SELECT *, reached_sessions / nullif(lag(reached_sessions) OVER (ORDER BY step), 0) AS step_rate FROM counted
