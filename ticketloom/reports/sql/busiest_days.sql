SELECT date_trunc('month', ticket_date)::DATE AS month_start, tickets, ticket_date
FROM tickets_by_day
WHERE ticket_date IS NOT NULL
QUALIFY rank() OVER (PARTITION BY month_start ORDER BY tickets DESC) = 1
