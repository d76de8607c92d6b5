SELECT owner_id AS partner_id, partner_name, partner_type,
       support_workloads.* EXCLUDE (owner_kind, owner_id)
FROM support_workloads
LEFT JOIN stage_partners ON stage_partners.partner_id = owner_id
WHERE owner_kind = 'partner'
