SELECT user_id, first_name, last_name, email, is_active FROM users
