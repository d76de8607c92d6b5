SELECT ticket_id, priority,
       (epoch(date_trunc('hour', resolved_at) - date_trunc('hour', created_at)) / 3600)::BIGINT
           AS resolution_hours
FROM tickets
