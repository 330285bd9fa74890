-- The users whose last edit bans them.
SELECT userid FROM blacklist_edits GROUP BY userid HAVING last(banned ORDER BY edited_at, edit_id)
