SELECT ticket_id, created_at, subject FROM tickets WHERE subject LIKE '%close%'
