SELECT * REPLACE (entity_name.trim() AS entity_name) FROM entities
