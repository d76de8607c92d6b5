SELECT ticket_id, ticket.partner_id, count(*) AS namesakes, count(entities.entity_id) AS at_partner,
       if(at_partner = 1, arg_min(namesake.investor_id, entities.entity_id), NULL) AS investor_id
FROM resolve_one_per_ticket ticket
JOIN stage_investors namesake ON full_name_norm = requester_name.lower()
LEFT JOIN entities
    ON entities.entity_id = namesake.entity_id AND entities.partner_id = ticket.partner_id
WHERE is_ambiguous_match
GROUP BY ticket_id, ticket.partner_id
