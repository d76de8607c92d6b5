SELECT close_id, fund_closes.partner_id, scheduled_close_date,
       count(investor_id) AS investors_reached,
       count(DISTINCT entity_id) AS entities_reached,
       count(investor_id) FILTER (kyc_status IS DISTINCT FROM 'approved') AS unverified_investors,
       count(investor_id) FILTER (relationship_manager_id IS NULL) AS self_managed_investors
FROM fund_closes
LEFT JOIN (SELECT * FROM investors JOIN entities USING (entity_id)) reached
    ON reached.partner_id = fund_closes.partner_id AND created_at::DATE <= scheduled_close_date
WHERE close_status = 'upcoming'
GROUP BY ALL
