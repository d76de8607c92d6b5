-- A snapshot row has no update time, so it sorts after every update of its ticket.
SELECT * EXCLUDE (update_id, exported_at, is_deleted)
FROM (SELECT * FROM tickets UNION ALL BY NAME SELECT * FROM ticket_updates)
QUALIFY is_deleted IS NOT TRUE AND 1 = row_number() OVER (
    PARTITION BY ticket_id ORDER BY updated_at DESC NULLS LAST, update_id DESC
)
