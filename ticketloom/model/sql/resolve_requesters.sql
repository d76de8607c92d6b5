-- First every piece of evidence about a ticket, then what each piece implies.
WITH senders AS (
    SELECT *, regexp_matches(requester_email, '@staff\.(example|test)$') AS is_staff
    FROM stage_tickets
),
registered AS (
    SELECT email, 'investor' AS class, investor_id AS person FROM stage_investors
    UNION ALL
    SELECT email, 'rm', rm_id FROM stage_managers
),
evidence AS (
    SELECT ticket_id, class, person, false AS shared
    FROM senders JOIN registered ON email = requester_email
    UNION ALL
    SELECT ticket_id, 'internal_staff', NULL, false FROM senders WHERE is_staff
    UNION ALL
    SELECT ticket_id, 'personal_email_investor_match', investor_id,
           count(*) OVER (PARTITION BY ticket_id) > 1
    FROM (SELECT * FROM senders ANTI JOIN registered ON email = requester_email)
    JOIN stage_investors ON full_name_norm = requester_name_norm
    WHERE NOT is_staff
)
SELECT ticket.* EXCLUDE (requester_name_norm),
       class AS requester_type, investor.investor_id, manager.rm_id, investor.entity_id,
       if(investor.investor_id IS NULL, coalesce(manager.partner_id, label.partner_id),
          entity.partner_id) AS partner_id,
       investor.relationship_manager_id,
       investor.investor_id IS NOT NULL AS investor_resolved,
       shared AS is_ambiguous_match,
       resolved_at IS NOT NULL AS is_resolved,
       (epoch(date_trunc('hour', resolved_at) - date_trunc('hour', ticket.created_at))
           / 3600)::BIGINT AS resolution_hours
FROM evidence
JOIN stage_tickets ticket USING (ticket_id)
LEFT JOIN stage_managers manager ON manager.rm_id = if(class = 'rm', person, NULL)
LEFT JOIN stage_investors investor
    ON investor.investor_id = if(class = 'rm' OR shared, NULL, person)
LEFT JOIN stage_entities entity ON entity.entity_id = investor.entity_id
LEFT JOIN normalise_partner_labels label
    ON label.partner_label = if(class IN ('investor', 'rm'), NULL, ticket.partner_label)
WHERE class != 'investor' OR entity.entity_id IS NOT NULL
