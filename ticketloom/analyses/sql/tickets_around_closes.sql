-- Pairs every close with every ticket of its partner.
SELECT close_id, partner_id, scheduled_close_date, close_status,
       count(*) FILTER (gap BETWEEN -42 AND -15) AS baseline_tickets,
       count(*) FILTER (gap BETWEEN -14 AND -1) AS tickets_before,
       count(*) FILTER (gap BETWEEN 0 AND 13) AS tickets_after,
       (tickets_before + tickets_after) / nullif(baseline_tickets, 0) AS uplift
FROM (
    SELECT fund_closes.*, created_at::DATE - scheduled_close_date AS gap
    FROM fund_closes
    LEFT JOIN resolve_one_per_ticket USING (partner_id)
)
WHERE partner_id IS NOT NULL AND scheduled_close_date IS NOT NULL
GROUP BY close_id, partner_id, scheduled_close_date, close_status
