-- With upsert_ticket_updates in place of tickets.
SELECT * FROM ticket_volume_vs_closes
