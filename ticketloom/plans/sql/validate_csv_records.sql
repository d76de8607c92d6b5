SELECT record_id, source_table, csv_text, reason FROM judged_csv_records WHERE reason IS NOT NULL
