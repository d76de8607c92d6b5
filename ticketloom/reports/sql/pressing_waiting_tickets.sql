SELECT ticket_id, status, priority, created_at
FROM tickets
WHERE status IN ('open', 'pending') AND priority IN ('urgent', 'high')
