WITH RECURSIVE logins AS (
    SELECT DISTINCT session_id, user_id FROM user_visit_action
), links AS (
    SELECT DISTINCT a.user_id AS one, b.user_id AS other FROM logins a JOIN logins b USING (session_id)
), reachable(user_id, other) AS (
    SELECT user_id, user_id FROM logins
    UNION
    SELECT user_id, links.other FROM reachable JOIN links ON links.one = reachable.other
)
SELECT user_id, min(other) AS group_id, count(*) AS group_size FROM reachable GROUP BY user_id
