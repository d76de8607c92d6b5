SELECT * FROM resolve_requesters WHERE requester_type = 'rm'
