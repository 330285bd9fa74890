-- Every ad record with its pieces and the reason, if any, to reject it.
SELECT *, split(value, ' ') AS pieces,
    CASE WHEN coalesce(value, '') = '' THEN 'empty'
         WHEN len(pieces) < 5 THEN 'short'
         WHEN list_contains(pieces[1:5], '') THEN 'blank_field'
         WHEN NOT regexp_full_match(pieces[1], '\d{1,13}') THEN 'bad_time' END AS reject_reason
FROM ads_log
