SELECT scheduled_close_date, partner_name, close_id, fund_name, close_status
FROM stage_closes
LEFT JOIN stage_partners USING (partner_id)
ORDER BY ALL
