SELECT * FROM ticket_resolution_hours
WHERE resolution_hours > CASE priority WHEN 'urgent' THEN 8 WHEN 'high' THEN 24 END
