SELECT ticket_id, requester_email IS NULL AS lacks_requester_email,
       created_at IS NULL AS lacks_created_at, tags IS NULL AS lacks_tags,
       partner_label IS NOT NULL AS has_label
FROM tickets
WHERE lacks_requester_email OR lacks_created_at OR lacks_tags
