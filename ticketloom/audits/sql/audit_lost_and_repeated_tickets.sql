SELECT ticket_id, requester_email, model_rows,
       CASE WHEN model_rows = 0 THEN
                CASE WHEN requester_email IS NULL THEN 'null_email'
                     WHEN requester_email IN (SELECT email FROM stage_investors)
                         THEN 'missing_entity'
                     ELSE 'no_match' END
            WHEN len(classes) > 1 THEN 'several_classes'
            WHEN classes[1] IN ('investor', 'rm') THEN 'shared_email'
            WHEN is_ambiguous THEN 'shared_name'
            ELSE 'shared_partner_name' END AS cause
FROM (
    SELECT ticket_id, stage_tickets.requester_email, count(requester_type) AS model_rows,
           list(DISTINCT requester_type) AS classes, bool_or(is_ambiguous_match) AS is_ambiguous
    FROM stage_tickets
    LEFT JOIN resolve_requesters USING (ticket_id)
    GROUP BY ALL
)
WHERE model_rows != 1
