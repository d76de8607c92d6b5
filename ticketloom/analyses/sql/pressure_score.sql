SELECT ticket_month, partner_id, total_tickets, upcoming_closes, total_aum_closing_gbp,
       coalesce((total_tickets - min(total_tickets) OVER ())
           / nullif(max(total_tickets) OVER () - min(total_tickets) OVER (), 0), 0)
           AS volume_signal,
       coalesce((upcoming_closes - min(upcoming_closes) OVER ())
           / nullif(max(upcoming_closes) OVER () - min(upcoming_closes) OVER (), 0), 0)
           AS close_signal,
       coalesce((total_aum_closing_gbp - min(total_aum_closing_gbp) OVER ())
           / nullif(max(total_aum_closing_gbp) OVER () - min(total_aum_closing_gbp) OVER (), 0), 0)
           AS capital_signal,
       0.4 * volume_signal + 0.3 * close_signal + 0.3 * capital_signal AS pressure_score
FROM ticket_volume_vs_closes
