SELECT ticket_id, status, created_at, resolved_at,
       CASE WHEN status IN ('open', 'pending') THEN
                if(resolved_at IS NOT NULL, 'unexpected_resolved_at', NULL)
            WHEN status IN ('resolved', 'closed') THEN
                CASE WHEN resolved_at IS NULL THEN 'missing_resolved_at'
                     WHEN resolved_at < created_at THEN 'resolved_before_created' END
            ELSE 'unknown_status' END AS problem
FROM tickets
WHERE problem IS NOT NULL
