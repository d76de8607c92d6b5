SELECT ticket_month, partner_id, partner_name, total_tickets, closes_in_month,
       total_aum_closing_gbp, mean_tickets,
       CASE WHEN total_tickets > mean_tickets AND closes_in_month > 0 THEN 'both'
            WHEN total_tickets > mean_tickets THEN 'volume'
            ELSE 'close' END AS cause
FROM (SELECT *, avg(nullif(total_tickets, 0)) OVER () AS mean_tickets FROM ticket_volume_vs_closes)
WHERE is_pressure_month
