SELECT * FROM stage_tickets WHERE regexp_matches(requester_email, '@staff\.(example|test)$')
