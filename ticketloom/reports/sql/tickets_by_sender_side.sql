SELECT date_trunc('month', tickets.created_at)::TIMESTAMP AS ticket_month,
       count(staff_tickets.requester_email) AS from_staff,
       count(tickets.requester_email) - from_staff AS from_outside
FROM tickets
LEFT JOIN staff_tickets USING (ticket_id)
GROUP BY ticket_month
