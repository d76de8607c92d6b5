SELECT ticket_month, partner_id, partner_name, partner_type,
       cell.* EXCLUDE (ticket_month, partner_id)
              REPLACE (round(avg_resolution_hours, 1) AS avg_resolution_hours),
       closes_in_month > 0
           OR total_tickets * count(nullif(total_tickets, 0)) OVER () > sum(total_tickets) OVER ()
           AS is_pressure_month
FROM align_monthly cell
LEFT JOIN stage_partners USING (partner_id)
