SELECT ticket_id, cleaned_name, count(investor_id) AS candidates,
       if(candidates = 1, min(investor_id), NULL) AS investor_id
FROM (
    SELECT ticket_id, regexp_replace(requester_name_norm, '^(mrs?|dr)\.? +', '') AS bare,
           split(bare, ',') AS sides,
           if(len(sides) = 2, trim(sides[2]) || ' ' || trim(sides[1]), bare) AS cleaned_name
    FROM staff_tickets
)
LEFT JOIN stage_investors ON full_name_norm = nullif(cleaned_name, '')
GROUP BY ticket_id, cleaned_name
