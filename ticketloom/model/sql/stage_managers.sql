SELECT * EXCLUDE (name, email), name.trim() AS rm_name, email.trim().lower() AS email FROM managers
