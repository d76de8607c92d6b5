SELECT date_trunc('month', created_at)::TIMESTAMP AS ticket_month, partner_id,
       count(ticket_id) AS total_tickets,
       count(if(requester_type = 'investor', 1, NULL)) AS tickets_from_investors,
       count(if(requester_type = 'rm', 1, NULL)) AS tickets_from_rms,
       count(if(requester_type = 'internal_staff', 1, NULL)) AS tickets_from_internal,
       count(if(priority IN ('urgent', 'high'), 1, NULL)) AS high_or_urgent_tickets,
       count(ticket_id) - count(resolved_at) AS tickets_still_open,
       avg(resolution_hours) AS avg_resolution_hours
FROM resolve_requesters
GROUP BY ALL
