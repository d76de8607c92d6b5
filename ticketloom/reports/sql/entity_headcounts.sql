SELECT entity_id, entity_name, count(investor_id) AS investors
FROM stage_entities
LEFT JOIN investors USING (entity_id)
GROUP BY ALL
