SELECT record_id, f[1]::BIGINT AS ticket_id, f[2] AS requester_email, f[3] AS requester_name,
       f[4] AS subject, f[5] AS status, f[6] AS priority, f[7]::TIMESTAMP AS created_at,
       f[8]::TIMESTAMP AS resolved_at, f[9] AS tags, f[10] AS partner_label
FROM judged_csv_records
WHERE source_table = 'tickets' AND reason IS NULL
