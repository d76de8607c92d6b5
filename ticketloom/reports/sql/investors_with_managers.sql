SELECT investor_id, full_name, rm_name, stage_managers.email AS rm_email
FROM stage_investors
LEFT JOIN stage_managers ON rm_id = relationship_manager_id
