WITH links AS (
    SELECT ticket.*,
           CASE WHEN requester_type IN ('investor', 'rm') THEN 'email'
                WHEN investor_resolved THEN 'name'
                WHEN staff.investor_id IS NOT NULL THEN 'staff_name'
                WHEN namesake.investor_id IS NOT NULL THEN 'namesake_label'
                WHEN near.investor_id IS NOT NULL THEN 'near_name'
                ELSE 'none' END AS link_basis,
           link_basis NOT IN ('email', 'name') AS needs_review,
           if(needs_review, coalesce(staff.investor_id, namesake.investor_id, near.investor_id),
              NULL) AS found_id
    FROM resolve_one_per_ticket ticket
    LEFT JOIN recover_staff_ticket_investors staff USING (ticket_id)
    LEFT JOIN disambiguate_namesakes namesake USING (ticket_id)
    LEFT JOIN (SELECT * FROM near_name_candidates WHERE candidates = 1) near USING (ticket_id)
)
SELECT ticket_id, requester_type, coalesce(found_id, links.investor_id) AS platform_investor_id,
       rm_id AS platform_rm_id, coalesce(entities.partner_id, links.partner_id) AS partner_id,
       link_basis, needs_review
FROM links
LEFT JOIN investors ON investors.investor_id = found_id
LEFT JOIN entities ON entities.entity_id = investors.entity_id
