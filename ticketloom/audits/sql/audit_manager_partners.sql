SELECT managers.partner_id AS employer_id, count(*) AS investors,
       count(*) FILTER (entities.partner_id != managers.partner_id) AS at_other_partner,
       count(*) - count(entities.partner_id) AS without_partner
FROM managers
JOIN investors ON relationship_manager_id = rm_id
LEFT JOIN entities USING (entity_id)
GROUP BY managers.partner_id
