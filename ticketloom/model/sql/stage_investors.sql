SELECT investor_id, user_id, email.trim().lower() AS email,
       investors.full_name.trim() AS full_name,
       investors.full_name.trim().lower() AS full_name_norm,
       entity_id, country, created_at, relationship_manager_id
FROM investors
