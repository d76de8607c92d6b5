SELECT created_at::DATE AS ticket_date, count(*) AS tickets FROM tickets GROUP BY ALL
