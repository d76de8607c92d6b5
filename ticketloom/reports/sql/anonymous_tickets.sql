SELECT ticket_id, NULL::VARCHAR AS requester_email, 'withheld' AS subject, status, priority,
       created_at AS raised_at, true AS is_anonymous
FROM tickets
