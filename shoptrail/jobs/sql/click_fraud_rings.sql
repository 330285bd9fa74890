WITH RECURSIVE attendance AS (
    SELECT DISTINCT userid, adid, city, ms // 1000 AS second FROM ad_clicks
), links AS (
    SELECT a.userid AS one, b.userid AS other FROM attendance a JOIN attendance b USING (adid, city, second)
    WHERE a.userid != b.userid GROUP BY ALL HAVING count(*) >= 3
), reachable(userid, other) AS (
    SELECT one, one FROM links
    UNION
    SELECT userid, links.other FROM reachable JOIN links ON links.one = reachable.other
)
SELECT userid, min(other) AS ring_id, count(*) AS ring_size,
    (SELECT count(*) FROM links WHERE one = userid) AS link_count
FROM reachable GROUP BY userid HAVING count(*) >= 3
