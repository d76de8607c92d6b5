-- DuckDB's trim removes exactly the Unicode space separators.
SELECT ticket_id, requester_email.trim().lower() AS requester_email,
       tickets.requester_name.trim() AS requester_name,
       tickets.requester_name.trim().lower() AS requester_name_norm,
       subject, status, priority, created_at, resolved_at, tags,
       partner_label.trim().lower() AS partner_label
FROM tickets
