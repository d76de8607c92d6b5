-- Every ticket also gets an unresolved row, which wins only if there is no other.
SELECT * FROM (
    SELECT * FROM resolve_requesters
    UNION ALL BY NAME
    SELECT * EXCLUDE (requester_name_norm), 'unresolved' AS requester_type,
           false AS investor_resolved, false AS is_ambiguous_match,
           resolved_at IS NOT NULL AS is_resolved,
           (epoch(date_trunc('hour', resolved_at) - date_trunc('hour', created_at))
               / 3600)::BIGINT AS resolution_hours
    FROM stage_tickets
)
QUALIFY 1 = row_number() OVER (
    PARTITION BY ticket_id
    ORDER BY list_position(
        ['investor', 'rm', 'internal_staff', 'personal_email_investor_match', 'unresolved'],
        requester_type
    ), investor_id, rm_id, partner_id
)
