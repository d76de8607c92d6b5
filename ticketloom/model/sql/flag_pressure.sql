SELECT ticket_month, partner_id, total_tickets, closes_in_month, is_pressure_month
FROM ticket_volume_vs_closes
