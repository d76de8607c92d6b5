SELECT close_id, fund_name, partner_id, scheduled_close_date, total_committed_aum,
       (DATE '2026-01-01' - scheduled_close_date)::INT AS days_overdue
FROM stage_closes
WHERE close_status = 'upcoming' AND days_overdue > 0
