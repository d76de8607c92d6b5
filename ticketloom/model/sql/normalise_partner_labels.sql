SELECT partner_label, meant AS canonical_partner_name, partner_id,
       meant IS NULL AS is_unrecognised_label
FROM (
    SELECT partner_label, arg_min(canonical_partner_name, rule_id) AS meant
    FROM stage_tickets
    LEFT JOIN label_rules ON contains(partner_label, keyword)
    GROUP BY partner_label
    HAVING partner_label IS NOT NULL
)
LEFT JOIN stage_partners ON partner_name = meant
