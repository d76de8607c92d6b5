SELECT date_trunc('month', created_at)::TIMESTAMP AS ticket_month,
       round(avg(resolution_hours), 1) AS avg_resolution_hours
FROM tickets
JOIN ticket_resolution_hours USING (ticket_id)
GROUP BY ALL
