SELECT * REPLACE (partner_name.trim() AS partner_name) FROM partners
