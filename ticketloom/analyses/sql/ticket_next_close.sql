SELECT ticket_id, ticket.partner_id, created_at, close_id, scheduled_close_date, close_status,
       (scheduled_close_date - created_at::DATE)::INT AS days_to_close
FROM resolve_one_per_ticket ticket
LEFT JOIN fund_closes
    ON fund_closes.partner_id = ticket.partner_id AND scheduled_close_date >= created_at::DATE
QUALIFY row_number() OVER (PARTITION BY ticket_id ORDER BY scheduled_close_date, close_id) = 1
