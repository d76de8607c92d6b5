SELECT cancelled_closes, count(*) AS cells, sum(total_tickets)::BIGINT AS tickets,
       avg(total_tickets) AS mean_tickets, max(total_tickets) AS max_tickets
FROM ticket_volume_vs_closes
GROUP BY cancelled_closes
