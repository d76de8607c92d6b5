SELECT CASE WHEN tickets.partner_label IS NULL THEN 'missing'
            WHEN canonical_partner_name IS NULL THEN 'unrecognised'
            WHEN has_partner THEN 'mapped'
            ELSE 'no_partner' END AS outcome,
       canonical_partner_name, count(*) AS tickets, count(*) / sum(count(*)) OVER () AS share,
       count(DISTINCT tickets.partner_label) AS raw_spellings,
       count(DISTINCT label.partner_label) AS normalised_spellings
FROM tickets
LEFT JOIN (
    SELECT DISTINCT partner_label, canonical_partner_name, partner_id IS NOT NULL AS has_partner
    FROM normalise_partner_labels
) label ON label.partner_label = tickets.partner_label.trim().lower()
GROUP BY outcome, canonical_partner_name
