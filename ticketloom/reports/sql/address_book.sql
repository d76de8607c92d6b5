SELECT full_name AS name, email, investor_id FROM stage_investors
UNION ALL BY NAME
SELECT rm_name AS name, email, rm_id FROM stage_managers
