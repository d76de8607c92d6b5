SELECT entity_id, entity_name, entity_name.trim() AS corrected
FROM entities
WHERE corrected != entity_name
