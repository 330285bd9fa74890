WITH changes AS (
    SELECT userid, banned, edit_id, make_timestamp(epoch_us(edited_at)) AS made_at FROM blacklist_edits
    QUALIFY banned != lag(banned, 1, false) OVER (PARTITION BY userid ORDER BY edited_at, edit_id)
), periods AS (
    SELECT userid, count(*) FILTER (WHERE banned) OVER in_order AS period_no, made_at AS banned_from,
        lead(made_at) OVER in_order AS banned_until
    FROM changes WINDOW in_order AS (PARTITION BY userid ORDER BY made_at, edit_id) QUALIFY banned
)
SELECT periods.*,
    count(*) FILTER (WHERE arrived_at >= banned_from AND coalesce(arrived_at < banned_until, true)) AS click_count
FROM periods LEFT JOIN ad_clicks USING (userid) GROUP BY ALL
