SELECT ticket_id, created_at, status, priority, requester_type, investor_id, rm_id, partner_id,
       investor_resolved, is_resolved, resolution_hours,
       unnest([piece.trim() FOR piece IN tags.split(',')]) AS tag,
       (SELECT full_name FROM stage_investors WHERE investor_id = t.investor_id) AS investor_name,
       (SELECT country FROM stage_investors WHERE investor_id = t.investor_id) AS country,
       (SELECT partner_name FROM stage_partners WHERE partner_id = t.partner_id) AS partner_name,
       (SELECT partner_type FROM stage_partners WHERE partner_id = t.partner_id) AS partner_type,
       (SELECT rm_name FROM stage_managers WHERE rm_id = t.rm_id) AS rm_name
FROM resolve_requesters t
