SELECT *, tickets / nullif(sum(tickets) OVER (), 0) AS share,
       without_investor / nullif(sum(tickets) OVER (), 0) AS without_investor_share
FROM (
    SELECT requester_type, count(ticket_id) AS tickets,
           count(ticket_id) - count(investor_id) AS without_investor,
           count(*) FILTER (is_ambiguous_match) AS ambiguous
    FROM (VALUES ('investor'), ('rm'), ('internal_staff'), ('personal_email_investor_match'),
                 ('unresolved')) classes (requester_type)
    LEFT JOIN resolve_one_per_ticket USING (requester_type)
    GROUP BY requester_type
)
