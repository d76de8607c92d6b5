SELECT status, priority, count(*) AS tickets FROM tickets GROUP BY ALL
