SELECT requester_email, min(created_at) AS first_ticket_at FROM stage_tickets GROUP BY ALL
