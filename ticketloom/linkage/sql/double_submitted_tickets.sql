WITH marked AS (
    SELECT *, coalesce(created_at - lag(created_at) OVER thread > INTERVAL 600 SECOND, true)
                  AS is_new
    FROM stage_tickets
    WHERE requester_email != '' AND subject IS NOT NULL AND created_at IS NOT NULL
    WINDOW thread AS (PARTITION BY requester_email, subject ORDER BY created_at, ticket_id)
)
SELECT ticket_id,
       last_value(if(is_new, ticket_id, NULL) IGNORE NULLS) OVER thread AS original_ticket_id,
       requester_email, created_at,
       (epoch_us(created_at) - max(if(is_new, epoch_us(created_at), NULL)) OVER thread) // 1000000
           AS seconds_after_original
FROM marked
WINDOW thread AS (PARTITION BY requester_email, subject ORDER BY created_at, ticket_id)
QUALIFY NOT is_new
