SELECT * EXCLUDE (update_id, updated_at, exported_at, is_deleted)
FROM (SELECT * FROM entities UNION ALL BY NAME SELECT * FROM entity_updates)
QUALIFY is_deleted IS NOT TRUE AND 1 = row_number() OVER (
    PARTITION BY entity_id ORDER BY updated_at DESC NULLS LAST, update_id DESC
)
