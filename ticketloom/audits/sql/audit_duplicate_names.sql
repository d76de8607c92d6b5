SELECT full_name_norm, count(*) AS investors, count(DISTINCT email) AS distinct_emails,
       count(DISTINCT entity_id) AS distinct_entities, min(investor_id) AS first_investor_id
FROM stage_investors
GROUP BY full_name_norm
HAVING count(full_name_norm) > 1
