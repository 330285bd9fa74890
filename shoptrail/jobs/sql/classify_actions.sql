SELECT user_id, session_id, page_id, action_at, kind, category_ids FROM typed_actions
