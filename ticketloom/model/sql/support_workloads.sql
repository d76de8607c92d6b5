-- The workload measures of every investor and every partner. Each of them gets a row without a
-- ticket as well, so that those who never wrote in appear.
SELECT owner_kind, owner_id,
       count(if(requester_type = 'investor', 1, NULL)) AS tickets_from_investors,
       count(if(requester_type = 'rm', 1, NULL)) AS tickets_from_rms,
       count(if(requester_type = 'internal_staff', 1, NULL)) AS tickets_from_internal,
       count(if(requester_type LIKE 'personal%', 1, NULL)) AS tickets_from_personal,
       count(ticket_id) AS total_tickets,
       count(if(status = 'open', 1, NULL)) AS tickets_open,
       count(if(status = 'pending', 1, NULL)) AS tickets_pending,
       count(if(status IN ('resolved', 'closed'), 1, NULL)) AS tickets_resolved_closed,
       count(if(priority = 'urgent', 1, NULL)) AS tickets_urgent,
       count(if(priority = 'high', 1, NULL)) AS tickets_high,
       count(if(priority = 'medium', 1, NULL)) AS tickets_medium,
       count(if(priority = 'low', 1, NULL)) AS tickets_low,
       min(created_at) AS first_ticket_at,
       max(created_at) AS last_ticket_at,
       round(10 * sum(resolution_hours) / count(resolution_hours)) / 10 AS avg_resolution_hours,
       max(resolution_hours) AS max_resolution_hours,
       count(ticket_id) = 0 AS has_no_tickets
FROM (
    SELECT 'investor' AS owner_kind, investor_id AS owner_id, *
    FROM resolve_requesters WHERE investor_resolved
    UNION ALL BY NAME
    SELECT 'partner' AS owner_kind, partner_id AS owner_id, * FROM resolve_requesters
    UNION ALL BY NAME
    SELECT 'investor' AS owner_kind, investor_id AS owner_id FROM investors
    UNION ALL BY NAME
    SELECT 'partner' AS owner_kind, partner_id AS owner_id FROM partners
)
GROUP BY owner_kind, owner_id
