SELECT partner_id AS email_partner_id, canonical_partner_name, count(*) AS tickets,
       count(*) / sum(count(*)) OVER (PARTITION BY partner_id) AS share,
       partner_name IS DISTINCT FROM canonical_partner_name AS is_conflict
FROM resolve_one_per_ticket
JOIN (SELECT DISTINCT partner_label, canonical_partner_name FROM normalise_partner_labels)
    USING (partner_label)
LEFT JOIN stage_partners USING (partner_id)
WHERE requester_type IN ('investor', 'rm')
  AND partner_id IS NOT NULL
  AND canonical_partner_name IS NOT NULL
GROUP BY partner_id, partner_name, canonical_partner_name
