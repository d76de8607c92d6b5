SELECT ticket_id, partner_label, requester_type, investor_id, rm_id, is_ambiguous_match,
       if(requester_type = 'internal_staff' OR is_ambiguous_match,
          coalesce(suggested_partner_id, ticket.partner_id), ticket.partner_id) AS partner_id,
       ticket.partner_id AS previous_partner_id
FROM resolve_one_per_ticket ticket
LEFT JOIN (
    SELECT partner_label, min(partner_id) AS suggested_partner_id
    FROM suggest_label_partners
    JOIN stage_partners ON partner_name = canonical_partner_name
    GROUP BY partner_label
) USING (partner_label)
