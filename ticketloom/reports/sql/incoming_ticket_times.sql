SELECT record_id, created_at, resolved_at FROM ingest_ticket_csv
