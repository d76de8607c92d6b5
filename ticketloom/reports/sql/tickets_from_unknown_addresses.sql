SELECT ticket_id, requester_email
FROM stage_tickets
ANTI JOIN address_book ON email = requester_email
