SELECT tickets.priority,
       avg(if(status IN ('resolved', 'closed'), resolution_hours, NULL)) AS avg_resolution_hours
FROM tickets
JOIN ticket_resolution_hours USING (ticket_id)
GROUP BY ALL
