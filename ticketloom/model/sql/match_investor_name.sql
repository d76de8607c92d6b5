SELECT * FROM resolve_requesters WHERE requester_type = 'personal_email_investor_match'
