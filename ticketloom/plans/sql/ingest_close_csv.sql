SELECT record_id, f[1] AS close_id, f[2] AS fund_id, f[3] AS fund_name, f[4] AS partner_id,
       f[5]::INT AS close_number, f[6]::DATE AS scheduled_close_date, f[7] AS close_status,
       f[8]::BIGINT AS total_committed_aum
FROM judged_csv_records
WHERE source_table = 'fund_closes' AND reason IS NULL
