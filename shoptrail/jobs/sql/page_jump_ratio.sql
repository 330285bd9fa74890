SELECT from_page, to_page, from_page || '-' || to_page AS jump, jump_count, visit_count,
    jump_count / visit_count AS ratio
FROM page_pairs WHERE from_page BETWEEN 1 AND 6 AND to_page = from_page + 1
