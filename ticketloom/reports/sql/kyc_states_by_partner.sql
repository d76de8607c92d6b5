SELECT * FROM (SELECT partner_id, kyc_status FROM entities)
PIVOT (count(*) FOR kyc_status IN ('approved', 'pending', 'expired', 'rejected'))
