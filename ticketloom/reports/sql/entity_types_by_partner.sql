SELECT partner_id, listagg(entity_type, ' | ' ORDER BY entity_type) AS entity_types
FROM (SELECT DISTINCT partner_id, entity_type FROM entities)
GROUP BY partner_id
