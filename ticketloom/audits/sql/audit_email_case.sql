WITH registered AS (SELECT email FROM investors UNION SELECT email FROM managers)
SELECT count(*) AS tickets,
       count(*) - count(requester_email) AS null_emails,
       count(*) FILTER (requester_email != requester_email.lower()) AS mixed_case,
       count(*) FILTER (requester_email != requester_email.trim()) AS padded,
       count(*) FILTER (requester_email IN (SELECT email FROM registered)) AS matched_raw,
       count(*) FILTER (
           requester_email.trim().lower() IN (SELECT email.trim().lower() FROM registered)
       ) AS matched_normalised,
       matched_normalised - matched_raw AS matched_only_after_cleaning
FROM tickets
