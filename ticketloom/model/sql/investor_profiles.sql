SELECT investor_id, full_name AS investor_name, stage_investors.email AS investor_email, country,
       created_at AS investor_registered_at, stage_entities.* EXCLUDE (partner_id),
       stage_partners.*, rm_id, rm_name, relationship_manager_id IS NOT NULL AS is_rm_managed
FROM stage_investors
JOIN stage_entities USING (entity_id)
JOIN stage_partners USING (partner_id)
LEFT JOIN stage_managers ON rm_id = relationship_manager_id
