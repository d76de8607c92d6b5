SELECT investor_id, entity_id, entity_name, partner_id, kyc_status
FROM investors
JOIN stage_entities USING (entity_id)
