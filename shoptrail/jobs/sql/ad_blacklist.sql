SELECT * FROM banned_users
